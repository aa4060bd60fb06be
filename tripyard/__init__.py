"""tripyard: batch ELT for city taxi-trip records on Apache Spark.

The package loads monthly trip feeds, brings them to one typed schema,
deduplicates and enriches them into a star schema (trip fact, zone and
vendor dimensions, monthly zone revenue), keeps those tables current with
append, merge and time-window reloads, and checks their quality.

Everything is expressed as DataFrame operations so that Catalyst plans the
work and the cluster runs it; no trip rows pass through the Python driver.
"""

__all__ = ["operators", "sources", "sinks", "functions", "plans", "streaming", "session"]

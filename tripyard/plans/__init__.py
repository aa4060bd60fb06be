"""Jobs: the star schema, questions, interval pipeline, fact loads, checks, audits and analytics."""

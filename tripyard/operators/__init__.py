"""Generic table operators: lookups, deduplication, top-k, incremental loads, checks.

Nothing here knows taxi column names; the plans compose these operators.
"""

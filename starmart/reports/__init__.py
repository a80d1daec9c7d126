"""Analytical reports on the star schema.

Each report is a transformation of model DataFrames, materialized or not, plus a job that runs it on
the sources. Window functions run only over aggregates whose cardinality is bounded by the calendar
or a fixed set of codes; data that can reach fact table size uses ``starmart.operators.ordered``.
"""

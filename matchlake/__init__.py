"""matchlake: a Spark pipeline for a daily football-fixtures feed.

It chooses the fetched daily pages, unnests them into match records, checks
the records against their contract, lands them as a day-partitioned JSON Lines
raw zone, flattens them into a typed results table and publishes that table as
week-partitioned Parquet registered in the Spark catalog.
"""

"""Predefined jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

The directory contains Parquet tables named ``<table>.parquet``:

- ``flights``: on-time performance records, with the 29 columns of ``gatecast.flights.schema.RECORD_SCHEMA``;
- ``later_flights``: the next batch of records, with the same schema;
- ``flight_lines``: uncompressed CSV files, as ``file_name, line_no, line_text``;
- ``flight_archives``: BZ2-compressed CSV files, as ``file_name, file_bytes``;
- ``takeoffs``: ``message_id``, ``sent_at`` and the columns that are known at take-off.

Each module has a companion ``_sql`` module with equivalent DuckDB reference queries for the tests.
"""

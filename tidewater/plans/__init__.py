"""Jobs: each reads its tables from a folder and returns the result DataFrame.

Every job takes ``(spark, base_dir)``; ``base_dir`` holds one Parquet file
per table (``readings.parquet``, ``reading_lines.parquet``, ...).  Jobs that
can be stated in SQL carry that SQL beside them as a constant, written for
DuckDB over views named like the tables, which the tests use as an
independent check.
"""

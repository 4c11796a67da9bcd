"""Jobs and named queries over stored tables.

Every query function takes ``(spark, tables_dir)``: the folder holding the
delivered tables as ``<name>.parquet``. Reference SQL beside a query states
the same result in DuckDB over those tables registered as views; the tests
compare the two.
"""

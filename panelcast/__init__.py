"""panelcast: weekly takings forecasting and staff planning on Spark.

The package turns a raw weekly feed of venue takings into a curated panel,
derives lag and moving-average features, trains and evaluates a regression
forest on a chronological split, rolls forecasts forward for every venue at
once, converts predicted revenue into suggested staff hours, and reports on
demand drivers, accuracy and staffing gaps.

Sub-packages:

- ``sources``: declared schemas, table readers and writers.
- ``functions``: column expressions (rounding, staffing band, calendar,
  cleaning) that stay inside Spark's generated code.
- ``operators``: ``DataFrame -> DataFrame`` building blocks.
- ``plans``: jobs and named queries that chain operators over stored tables.
- ``streaming``: Structured Streaming jobs that keep tables current.
"""

__version__ = "0.1.0"

"""Reading delivered tables under a declared schema, and writing results.

Readers compare the stored schema with the declared one before any data is
read, so a file whose columns or types differ fails the run at once instead
of producing silent nulls. Only the footer is read for the comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.session import prepare_session
from panelcast.sources import schemas


class SchemaMismatchError(ValueError):
    """Raised when a stored table does not have its declared schema."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _describe(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``, failing on any mismatch.

    Jobs over delivered tables cut lineage with checkpoints and run package
    code on the executors, so the session is prepared for both here.
    """
    prepare_session(spark)
    stored = spark.read.parquet(path).schema
    if _describe(stored) != _describe(schema):
        raise SchemaMismatchError(
            f"{path}: stored schema {_describe(stored)} differs from the "
            f"declared schema {_describe(schema)}"
        )
    return spark.read.schema(schema).parquet(path)


def read_venue_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "venue_weeks"), schemas.VENUE_WEEKS)


def read_venue_week_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(
        spark, table_path(tables_dir, "venue_week_updates"), schemas.VENUE_WEEK_UPDATES
    )


def read_holdout_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "holdout_scores"), schemas.HOLDOUT_SCORES)


def read_forecast_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "forecast_scores"), schemas.FORECAST_SCORES)


def read_panel_csv(
    spark: SparkSession, path: str, schema: T.StructType | str = schemas.PANEL
) -> DataFrame:
    """Read a panel (or results) CSV with a header; malformed rows fail."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .option("multiLine", True)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what was there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_counted(df: DataFrame, path: str) -> int:
    """Write ``df`` as Parquet at ``path`` and return the rows written.

    The count is observed during the write, not by a second pass.
    """
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(obs.get["rows"])


def write_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` as CSV with a header, replacing older files.

    Outer spaces are kept. Dates are written as yyyy-MM-dd. The number of data rows is observed
    while writing, so no second pass over the data is needed.
    """
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    (
        observed.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )
    return int(obs.get["rows"])

"""What weather, local events and promotions each add to weekly revenue.

Log revenue is a sum of a constant per venue, per calendar year and per month, and a coefficient
times each driver. Taking each venue's means off all columns removes its constant, however many
venues there are. What remains is one small matrix of products, whose size depends on the number
of years alone: tasks add it up over Arrow batches, and the driver solves it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DRIVERS = ["weather_score", "local_event", "promotion"]
# Shares below this count as zero when directions without any variation are looked for.
TOLERANCE = 1e-9


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of the outer products of all rows, by cell."""
    total = None
    for batch in batches:
        rows = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        total = rows.T @ rows + (0 if total is None else total)
    if total is not None:
        cells = pa.array(np.arange(total.size), pa.int32())
        yield pa.RecordBatch.from_arrays([cells, pa.array(total.ravel())], ["cell", "value"])


def coefficients(products: np.ndarray, wanted: int) -> list[float | None]:
    """Least-squares coefficients of the first ``wanted`` columns on the last one.

    A coefficient is None if other columns can stand in for its own.
    """
    size = np.sqrt(np.diag(products)[:-1])
    scale = np.where(size > TOLERANCE * max(size.max(), 1), size, np.inf)
    values, vectors = np.linalg.eigh(products[:-1, :-1] / np.outer(scale, scale))
    used = values > TOLERANCE * max(values.max(), TOLERANCE)
    free = np.abs(vectors[:, ~used]).max(axis=1, initial=0) > TOLERANCE**0.5
    within = vectors[:, used]
    found = within @ ((within.T @ (products[:-1, -1] / scale)) / values[used]) / scale
    return [None if free[i] else float(found[i]) for i in range(wanted)]


def driver_effects(panel: DataFrame) -> DataFrame:
    """Relative change of revenue per unit of each driver, over weeks with positive revenue.

    ``effect`` is null where the weeks don't tell: without rows, or if a driver never varies
    apart from the venue, the season and the other drivers.
    """
    spark = panel.sparkSession
    revenue = F.col("revenue")
    rows = panel.where((revenue > 0) & (revenue < float("inf"))).dropna(subset=DRIVERS)
    by_year = rows.groupBy(F.year("date").alias("year")).count().orderBy("year").collect()
    n_weeks = sum(r["count"] for r in by_year)
    effects: list[float | None] = [None] * len(DRIVERS)
    if n_weeks:
        years = [(F.year("date") == r["year"]).cast("double") for r in by_year[1:]]
        months = [(F.month("date") == m).cast("double") for m in range(2, 13)]
        columns = [*[F.col(d).cast("double") for d in DRIVERS], *years, *months, F.log(revenue)]
        venue = Window.partitionBy("venue_id")
        centred = rows.select(
            *[(c - F.avg(c).over(venue)).alias(f"c{i}") for i, c in enumerate(columns)]
        )
        sums = centred.mapInArrow(_products, "cell int, value double").groupBy("cell")
        cells = sums.agg(F.sum("value").alias("value")).orderBy("cell").collect()
        products = np.array([r["value"] for r in cells]).reshape(len(columns), len(columns))
        found = coefficients(products, len(DRIVERS))
        effects = [None if c is None else float(np.expm1(c)) for c in found]
    return spark.createDataFrame(
        [(d, n_weeks, e) for d, e in zip(DRIVERS, effects)],
        "driver string, n_weeks long, effect double",
    )

"""Whitening of embeddings over their distinct vectors.

Entries are read as whole numbers, so that equal vectors are found exactly: an
entry c becomes x = floor(64 c) + 1,000,000. Identical x vectors are grouped, and
each group weighs one, or as much as it has rows. Sums are exact; the covariance
is a product of centred matrices, made per task and added up row by row. Each
distinct vector is whitened once, and the result is joined back to its rows.

Rows whose vector is NULL, empty or holds a NULL or non-finite entry are left out, as
are vectors of another length than most. Entries beyond 2**40 count as 2**40. Directions
in which the vectors do not vary have no component. An empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.lookup import lookup
from touchline.session import scratch_dir, ship_package

SCALE, SHIFT, LARGEST = 64, 1_000_000, float(1 << 40)
RANK = 1e-12  # least eigenvalue of a component, as a share of the largest
LONGEST = (1 << 63) - 1


def whole_numbers(vector: Column) -> Column:
    """x of every entry."""
    return F.transform(vector, lambda c: F.floor(F.greatest(F.least(c.cast("double") * SCALE, F.lit(LARGEST)), F.lit(-LARGEST))) + SHIFT)


def _usable(rows: DataFrame, column: str) -> DataFrame:
    """Rows with x, for finite vectors of the most common length (of several, the longest)."""
    finite = F.forall(F.col(column), lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    kept = rows.filter(F.col(column).isNotNull() & (F.size(column) > 0) & finite)
    sizes = kept.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return kept.filter(F.size(column) == (sizes[0] if sizes else 0)).withColumn("x", whole_numbers(F.col(column)))


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _totals(distinct: DataFrame) -> tuple[int, list[int]]:
    """Exact sum of the weights, and of the weighted vectors per dimension."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                weight, x = batch.column("weight").to_numpy(), _matrix(batch, "x")
                columns = np.hstack([weight[:, None], x])
                exact = columns.astype(object) if float(np.abs(x).max()) * float(weight.sum()) > 2**62 else columns
                sums = [int(weight.sum()), *(weight @ exact[:, 1:])]
                yield pa.RecordBatch.from_pydict({"at": pa.array(range(len(sums)), pa.int32()), "s": pa.array(map(str, sums))})

    sums = distinct.select("weight", "x").mapInArrow(add, "at int, s string").groupBy("at").agg(F.sum(F.col("s").cast("decimal(38,0)")))
    found = [int(total) for _, total in sorted(map(tuple, sums.collect()))]
    return (found[0], found[1:]) if found else (0, [])


def covariance(rows: DataFrame, column: str, weight: str, n: int, centre: np.ndarray) -> np.ndarray:
    """Weighted covariance of `column` about `centre`, divisor n."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centre), len(centre)))
        for batch in batches:
            if batch.num_rows:
                centred = _matrix(batch, column) - centre
                total += (centred * batch.column(weight).to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_pydict({"at": pa.array(range(len(centre)), pa.int32()), "v": pa.array(list(total), pa.list_(pa.float64()))})

    parts = rows.select(weight, column).mapInArrow(multiply, "at int, v array<double>")
    sums = parts.select("at", array_to_vector("v").alias("v")).groupBy("at").agg(Summarizer.sum(F.col("v")))
    return np.array([row.toArray() for _, row in sorted(map(tuple, sums.collect()), key=lambda r: r[0])]) / n


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> tuple[np.ndarray, list[int | None]]:
    """x - S/n, and the exact sum of (n x - S)^2 over the dimensions; None beyond 64 bits."""
    whole, rest = np.array([s // n for s in sums]), np.array([s % n for s in sums])
    near = x - whole
    largest = (float(np.abs(near).max()) + 1) * n
    scaled = near * n - rest if largest**2 * x.shape[1] < LONGEST else near.astype(object) * n - rest
    squares = [int(s) for s in (scaled * scaled).sum(axis=1)]
    return near - rest / n, [s if s <= LONGEST else None for s in squares]


def whiten(rows: DataFrame, column: str = "embedding", components: int = 16, weigh_copies: bool = False) -> DataFrame:
    """The columns of `rows` without the vector, with n, deviation, identity_error and, per
    component, the arrays whitened and explained. Clashing columns of `rows` give way.

    n is the sum of the weights, deviation the exact sum of (n x - S)^2 over the
    dimensions (NULL beyond 64 bits), explained the component's share of the variance
    and identity_error how far the whitened covariance is from the identity.
    """
    spark = rows.sparkSession
    ship_package(spark)
    folder = scratch_dir(spark, "whitening")
    usable = _usable(rows.drop("x", "n", "deviation", "identity_error", "whitened", "explained", "_key"), column)
    weight = F.col("copies") if weigh_copies else F.lit(1).cast("long")
    usable.groupBy("x").agg(F.count(F.lit(1)).alias("copies")).withColumn("weight", weight).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    n, sums = _totals(distinct)
    mean = np.array([s / n for s in sums])
    values, vectors = np.zeros(0), np.zeros((len(sums), 0))
    if n:
        # Shifting by whole numbers first keeps all digits of the centred entries.
        base = [s // n for s in sums]
        near = distinct.withColumn("x", F.zip_with("x", F.array(*map(F.lit, base)), lambda x, b: (x - b).cast("double")))
        spread = covariance(near, "x", "weight", n, np.array([(s % n) / n for s in sums]))
        values, vectors = np.linalg.eigh((spread + spread.T) / 2)
        values, vectors = values[::-1], vectors[:, ::-1]
        trace = float(np.trace(spread))
        kept = int((values[:components] > RANK * max(values[0], 0)).sum()) if values[0] > 0 else 0
        values, vectors = values[:kept], vectors[:, :kept]
    projection = vectors / np.sqrt(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                centred, deviation = _deviations(_matrix(batch, "x"), n, sums)
                yield pa.RecordBatch.from_pydict({
                    "x": batch.column("x"), "copies": batch.column("copies"), "weight": batch.column("weight"),
                    "deviation": pa.array(deviation, pa.int64()), "whitened": pa.array(list(centred @ projection), pa.list_(pa.float64()))})

    white = distinct.mapInArrow(project, "x array<long>, copies long, weight long, deviation long, whitened array<double>")
    key = F.sha2(F.array_join("x", ","), 256).alias("_key")
    white.select(key, "copies", "weight", "deviation", "whitened").write.parquet(f"{folder}/whitened")
    white = spark.read.parquet(f"{folder}/whitened")
    error = None
    if len(values):
        centre = white.agg(*[F.sum(F.col("whitened")[i] * F.col("weight")) / n for i in range(len(values))]).first()
        error = float(np.abs(covariance(white, "whitened", "weight", n, np.array(centre)) - np.eye(len(values))).max())
    total = white.agg(F.sum("copies")).first()[0] or 0
    keyed = usable.select("*", key).drop("x", column)
    shares = F.array(*[F.lit(float(v / trace)) for v in values]).cast("array<double>")
    return lookup(keyed, white.drop("weight"), ["_key"], "copies", total).drop("_key").withColumns(
        {"n": F.lit(n).cast("long"), "explained": shares, "identity_error": F.lit(error).cast("double")})

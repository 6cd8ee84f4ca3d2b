"""Profiling of a table: column types and missing counts, missing shares per
group, equal-width histograms, box-plot statistics, correlations and quantiles.

Everything is computed with single-pass aggregates and `unpivot`, so the
number of Spark jobs does not grow with the number of columns.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.session import checkpoint_root, ship_package


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: its 1-based position, Spark type name, present and missing counts."""
    spark = df.sparkSession
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{c}`")).alias(f"_nn{i}") for i, c in enumerate(df.columns)],
    )
    meta = spark.createDataFrame(
        [(c, i + 1, f.dataType.simpleString().lower()) for i, (c, f) in enumerate(zip(df.columns, df.schema.fields))],
        "Column string, Position int, Type string",
    )
    long = counts.select(
        "_rows",
        F.inline(F.array(*[
            F.struct(F.lit(i + 1).alias("Position"), F.col(f"_nn{i}").alias("Non_Null"))
            for i in range(len(df.columns))
        ])),
    )
    return meta.join(long, "Position").select(
        "Column", "Position", "Type", "Non_Null", (F.col("_rows") - F.col("Non_Null")).alias("Missing"),
    )


def missing_map(df: DataFrame, by: Sequence[str] = ("League", "Season")) -> DataFrame:
    """Share of NULLs in every other column, per group of `by`."""
    cols = [c for c in df.columns if c not in by]
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("Rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_m{i}") for i, c in enumerate(cols)],
    )
    long = agg.select(
        *by, "Rows",
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("Column"), F.col(f"_m{i}").alias("_missing")) for i, c in enumerate(cols)
        ])),
    )
    return long.select(*by, "Column", "Rows", (F.col("_missing") / F.col("Rows")).alias("Missing_Share"))


def _long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(Column, Value) pairs of the given numeric columns, NULLs dropped."""
    stacked = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [], list(cols), "Column", "Value",
    )
    return stacked.filter(F.col("Value").isNotNull())


def histograms(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width histograms over [min, max] of each column, all bins listed.

    A constant column uses [v - 0.5, v + 0.5]; the last bin also holds the
    maximum. The ranges have one row per column, so they are broadcast and the
    values stay where they are.
    """
    values = _long_values(df, cols)
    ranges = values.groupBy("Column").agg(F.min("Value").alias("lo"), F.max("Value").alias("hi"))
    ranges = ranges.select(
        "Column",
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
    )
    width = (F.col("hi") - F.col("lo")) / bins
    binned = values.join(F.broadcast(ranges), "Column").select(
        "Column",
        F.least(F.floor((F.col("Value") - F.col("lo")) / width), F.lit(bins - 1)).cast("int").alias("Bin"),
    )
    counts = binned.groupBy("Column", "Bin").agg(F.count(F.lit(1)).alias("Count"))
    grid = ranges.select("Column", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("Bin"))
    return grid.join(counts, ["Column", "Bin"], "left").select(
        "Column", "Bin",
        (F.col("lo") + F.col("Bin") * width).alias("Lower"),
        (F.col("lo") + (F.col("Bin") + 1) * width).alias("Upper"),
        F.coalesce("Count", F.lit(0)).cast("long").alias("Count"),
    )


def box_stats(df: DataFrame, by: str, value: str) -> DataFrame:
    """Quartiles (linear interpolation), whiskers at the furthest values within
    1.5 IQR, and the number of outliers, per group.

    The quartiles are exact `percentile` aggregates; whiskers and outliers come
    from a second aggregate over the rows joined to their group's fences, one short row
    per group, which are broadcast.
    """
    v = F.col(value).cast("double")
    rows = df.select(by, v.alias("_v")).filter(F.col("_v").isNotNull())
    q = rows.groupBy(by).agg(
        F.count(F.lit(1)).alias("N"),
        F.percentile("_v", 0.25).alias("Q1"),
        F.percentile("_v", 0.5).alias("Median"),
        F.percentile("_v", 0.75).alias("Q3"),
    )
    fences = q.select(
        by, "N", "Q1", "Median", "Q3",
        (F.col("Q1") - 1.5 * (F.col("Q3") - F.col("Q1"))).alias("_lo"),
        (F.col("Q3") + 1.5 * (F.col("Q3") - F.col("Q1"))).alias("_hi"),
    )
    inside = (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))
    whisk = rows.join(F.broadcast(fences.select(by, "_lo", "_hi")), by).groupBy(by).agg(
        F.min(F.when(inside, F.col("_v"))).alias("Lower_Whisker"),
        F.max(F.when(inside, F.col("_v"))).alias("Upper_Whisker"),
        F.count_if(~inside).alias("Outliers"),
    )
    return fences.join(whisk, by).select(
        by, "N", "Q1", "Median", "Q3", "Lower_Whisker", "Upper_Whisker", "Outliers",
    )


PAIR_FIELDS = ("n", "sa", "sb", "sab", "saa", "sbb")


def _pair_sums(cols: Sequence[str], means: Sequence[float]):
    """Per task and pair of columns: sums and products about `means`, and ranges, of rows that have both."""
    d = len(cols)
    at = np.triu_indices(d)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, low, high = np.zeros((6, d, d)), np.full((d, d), np.inf), np.full((d, d), -np.inf)
        for batch in batches:
            present = np.column_stack([c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns])
            values = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns]) - means
            x, m = np.where(present, values, 0.0), present.astype(float)
            sums += np.array([m.T @ m, x.T @ m, m.T @ x, x.T @ x, (x * x).T @ m, m.T @ (x * x)])
            for b in range(d):  # range of every column over the rows that have column b
                both = present & present[:, b : b + 1]
                low[:, b] = np.minimum(low[:, b], np.where(both, values, np.inf).min(axis=0, initial=np.inf))
                high[:, b] = np.maximum(high[:, b], np.where(both, values, -np.inf).max(axis=0, initial=-np.inf))
        parts = dict(zip(PAIR_FIELDS, sums)) | {"la": low, "ha": high, "lb": low.T, "hb": high.T}
        yield pa.RecordBatch.from_pydict({"a": at[0].astype(np.int32), "b": at[1].astype(np.int32)} | {k: v[at] for k, v in parts.items()})

    return run


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns, in long form.

    Each pair counts the rows that have both values. The input is evaluated once and
    stored; a first pass takes the means, about which every task then multiplies its
    rows into one matrix of products. NULL when fewer than two rows have both values or
    either column is constant over them.
    """
    spark = df.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    stored = df.select(*[F.col(f"`{c}`").cast("double").alias(f"c{i}") for i, c in enumerate(cols)]).checkpoint()
    means = [m or 0.0 for m in stored.agg(*[F.avg(c) for c in stored.columns]).first()]
    names = [*PAIR_FIELDS, "la", "ha", "lb", "hb"]
    parts = stored.mapInArrow(_pair_sums(cols, means), "a int, b int, " + ", ".join(f"{n} double" for n in names))
    pairs = parts.groupBy("a", "b").agg(
        *[F.sum(n).alias(n) for n in PAIR_FIELDS], ((F.min("la") < F.max("ha")) & (F.min("lb") < F.max("hb"))).alias("varies"))
    spread = lambda s, ss: F.col(ss) - F.col(s) * F.col(s) / F.col("n")
    corr = (F.col("sab") - F.col("sa") * F.col("sb") / F.col("n")) / F.sqrt(spread("sa", "saa") * spread("sb", "sbb"))
    bounded = F.when(F.col("a") == F.col("b"), 1.0).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr)))
    found = pairs.select("a", "b", F.col("n").cast("long").alias("N"), F.when((F.col("n") >= 2) & F.col("varies"), bounded).alias("Corr"))
    both = found.unionByName(found.filter("a != b").select(F.col("b").alias("a"), F.col("a").alias("b"), "N", "Corr"))
    name = lambda c: F.array(*map(F.lit, cols))[F.col(c)]
    return both.select(name("a").alias("Column_A"), name("b").alias("Column_B"), "N", "Corr")


def approx_quantiles(df: DataFrame, cols: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Approximate Q1, median and Q3 of each column (Greenwald-Khanna sketches).

    With accuracy 10000 the rank error is at most n/10000, well inside 1% of
    n, and every returned value is one of the column's values.
    """
    values = _long_values(df, cols)
    q = values.groupBy("Column").agg(
        F.percentile_approx("Value", [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return q.select(
        "Column", F.col("q")[0].alias("Q1"), F.col("q")[1].alias("Median"), F.col("q")[2].alias("Q3"),
    )

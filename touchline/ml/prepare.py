"""Model input: feature arrays, the seeded train/test split and the scalers.

Scalers are fitted with one grouped aggregate over the training rows and
applied as array expressions joined by group, so nothing row-level reaches the
driver and the fitted state is a few numbers per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.plans.features import FEATURES

LABEL_OFFSET = 1  # Outcome -1/0/1 -> label 0/1/2

STANDARD_IN_MIXED = ("Capacity", "Round", "Elo_home", "Elo_away")
HISTORY_FEATURES = tuple(f for f in FEATURES if f.startswith(("HT_", "AT_")))


def assemble_features(features: DataFrame, cols: Sequence[str] = FEATURES, label: str = "Outcome") -> DataFrame:
    """The numeric features as one array<double> and the outcome as a 0/1/2 label.

    Rows with a NULL feature are dropped.
    """
    complete = features.na.drop(subset=list(cols))
    return complete.select(
        "Link", "League", F.col(label).alias("Outcome"),
        (F.col(label) + LABEL_OFFSET).cast("double").alias("Label"),
        F.array(*[F.col(c).cast("double") for c in cols]).alias("Features"),
    )


def split_column(key: str | Column, seed: int = 0, test: float = 0.2) -> Column:
    """'test' or 'train' from a hash of the seed and the row key.

    The assignment depends only on (seed, key): not on partitioning, row order
    or other rows, so every model and every rerun sees the same split.
    """
    key = F.col(key) if isinstance(key, str) else key
    bucket = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), key)), 1, 8), 16, 10).cast("double")
    return F.when(bucket / F.lit(float(2 ** 32)) < test, F.lit("test")).otherwise(F.lit("train"))


def split_train_test(rows: DataFrame, key: str = "Link", seed: int = 0, test: float = 0.2) -> DataFrame:
    """Rows with a Split column: about `test` of them 'test', the rest 'train'."""
    return rows.withColumn("Split", split_column(key, seed, test))


# ----------------------------------------------------------------------------- scalers

def _positions(names: Sequence[str], cols: Sequence[str]) -> list[int]:
    return [list(names).index(c) for c in cols]


def fit_scaler(rows: DataFrame, kind: str, positions: Sequence[int], group: str | None = None,
               features: str = "Features") -> DataFrame:
    """Fitted scaling state per group: a (shift, scale) array pair.

    kind 'standard': shift = mean, scale = population standard deviation;
    kind 'minmax': shift = min, scale = max - min. A zero scale maps to 0.
    """
    keys = [group] if group else []
    aggs = []
    for i, p in enumerate(positions):
        x = F.col(features)[p]
        if kind == "standard":
            aggs += [F.avg(x).alias(f"a{i}"), F.stddev_pop(x).alias(f"b{i}")]
        elif kind == "minmax":
            aggs += [F.min(x).alias(f"a{i}"), (F.max(x) - F.min(x)).alias(f"b{i}")]
        else:
            raise ValueError(kind)
    stats = rows.groupBy(*keys).agg(*aggs)
    n = len(positions)
    return stats.select(
        *keys,
        F.array(*[F.col(f"a{i}") for i in range(n)]).alias(f"{kind}_shift"),
        F.array(*[F.col(f"b{i}") for i in range(n)]).alias(f"{kind}_scale"),
    )


def _scaled(features: str, positions: Sequence[int], kind: str) -> Column:
    shift, scale = F.col(f"{kind}_shift"), F.col(f"{kind}_scale")
    parts = []
    for i, p in enumerate(positions):
        x = F.col(features)[p]
        parts.append(F.when(scale[i] > 0, (x - shift[i]) / scale[i]).otherwise(F.lit(0.0)))
    return F.array(*parts) if parts else F.array().cast("array<double>")


def apply_scalers(rows: DataFrame, fitted: Sequence[tuple[str, Sequence[int], DataFrame]], group: str | None = None,
                  features: str = "Features", out: str = "Scaled", passthrough: Sequence[int] = ()) -> DataFrame:
    """Scale rows with fitted states joined by group.

    `fitted` lists (kind, positions, state) triples; the output array holds the
    scaled positions of each triple in order, then the `passthrough` positions
    unscaled.
    """
    joined = rows
    for kind, _, state in fitted:
        # One short row per group, so a large league is not dealt to one task.
        joined = joined.join(F.broadcast(state), group, "left") if group else joined.crossJoin(F.broadcast(state))
    parts = [_scaled(features, positions, kind) for kind, positions, _ in fitted]
    if passthrough:
        parts.append(F.array(*[F.col(features)[p] for p in passthrough]))
    scaled = F.concat(*parts) if len(parts) > 1 else parts[0]
    drop = [c for kind, _, _ in fitted for c in (f"{kind}_shift", f"{kind}_scale")]
    return joined.withColumn(out, scaled).drop(*drop)


def scale_features(rows: DataFrame, mode: str, fit_on: Column | None = None, group: str | None = None,
                   names: Sequence[str] = FEATURES, features: str = "Features", out: str = "Scaled") -> DataFrame:
    """Scale `features` by `mode` with state fitted on the rows where `fit_on` holds.

    'raw' copies the array, 'standard' standardizes every position, 'minmax'
    min-max scales every position, and 'mixed' standardizes Capacity, Round and
    both ratings, min-max scales the fourteen history features and drops the rest.
    """
    fit_rows = rows.filter(fit_on) if fit_on is not None else rows
    all_pos = list(range(len(names)))
    if mode == "raw":
        return rows.withColumn(out, F.col(features))
    if mode in ("standard", "minmax"):
        state = fit_scaler(fit_rows, mode, all_pos, group, features)
        return apply_scalers(rows, [(mode, all_pos, state)], group, features, out)
    if mode == "mixed":
        std_pos = _positions(names, [c for c in STANDARD_IN_MIXED if c in names])
        mm_pos = _positions(names, [c for c in names if c in HISTORY_FEATURES])
        fitted = [
            ("standard", std_pos, fit_scaler(fit_rows, "standard", std_pos, group, features)),
            ("minmax", mm_pos, fit_scaler(fit_rows, "minmax", mm_pos, group, features)),
        ]
        return apply_scalers(rows, fitted, group, features, out)
    raise ValueError(mode)

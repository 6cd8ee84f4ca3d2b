"""Season-totals modelling: indicator encoding of the categorical columns and a
held-out classification report of logistic regression with mixed scaling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import clean_capacity
from touchline.ml import models
from touchline.ml.prepare import apply_scalers, fit_scaler, split_column
from touchline.operators.scores import classification_report
from touchline.session import checkpoint_root

CATEGORICAL = ("Home_Team", "Away_Team", "League", "Referee", "Pitch", "Country")

REPORT_STANDARD = ("Season", "Elo_home", "Home_Yellow", "Elo_away", "Away_Yellow")
REPORT_MINMAX = (
    "Round", "Capacity", "HT_total_score_so_far_season", "HT_home_total_scores_season",
    "HT_home_total_wins_season", "HT_home_total_losses_season", "HT_home_total_draws_season", "Home_Red",
    "AT_total_score_so_far_season", "AT_away_total_scores_season", "AT_away_total_wins_season",
    "AT_away_total_losses_season", "AT_away_total_draws_season", "Away_Red",
)


def one_hot(df: DataFrame, cols: Sequence[str] = CATEGORICAL) -> DataFrame:
    """Replace each categorical column by a sparse indicator vector, omitting its first sorted level.

    `<col>_onehot` has the vector's `size`, the `indices` that are set and their `values`:
    index i stands for level i + 1, counted from 0 in sorted order. The first level and
    NULL set none. The levels are a table that is joined to the rows; the input is
    evaluated once and stored.
    """
    checkpoint_root(df.sparkSession)
    stored = df.checkpoint()
    levels = stored.select(*cols).unpivot([], list(cols), "_column", "_level").filter("_level is not null").distinct()
    order = Window.partitionBy("_column").orderBy("_level")
    levels = levels.withColumn("_at", F.row_number().over(order) - 2).checkpoint()
    sizes = levels.agg(*[F.coalesce(F.max(F.when(F.col("_column") == c, F.col("_at") + 1)), F.lit(0)).alias(f"_size_{c}") for c in cols])
    out = stored.crossJoin(F.broadcast(sizes))
    for c in cols:
        own = levels.filter(F.col("_column") == c).select(F.col("_level").alias(c), "_at")
        set_ = F.col("_at") >= 0
        vector = F.struct(
            F.col(f"_size_{c}").alias("size"),
            F.when(set_, F.array("_at")).otherwise(F.array().cast("array<int>")).alias("indices"),
            F.when(set_, F.array(F.lit(1.0))).otherwise(F.array().cast("array<double>")).alias("values"))
        out = out.join(own, c, "left").withColumn(f"{c}_onehot", vector).drop("_at", f"_size_{c}")
    return out.drop(*cols)


def season_totals_report(repaired: DataFrame, seed: int = 0, test: float = 0.2) -> DataFrame:
    """Per-class precision, recall and F1 on held-out matches of repaired season totals."""
    cols = (*REPORT_STANDARD, *REPORT_MINMAX)
    rows = repaired.withColumn("Capacity", clean_capacity("Capacity")).na.drop(subset=list(cols) + ["Wins"])
    rows = rows.select(
        "Link", F.lit("All").alias("Group"), F.col("Wins").alias("Outcome"),
        (F.col("Wins") + 1).cast("double").alias("Label"),
        F.array(*[F.col(c).cast("double") for c in cols]).alias("Features"),
    ).withColumn("Split", split_column("Link", seed, test))
    checkpoint_root(repaired.sparkSession)
    rows = rows.checkpoint()
    train = F.col("Split") == "train"
    std_pos = list(range(len(REPORT_STANDARD)))
    mm_pos = list(range(len(REPORT_STANDARD), len(cols)))
    fitted = [
        ("standard", std_pos, fit_scaler(rows.filter(train), "standard", std_pos, "Group")),
        ("minmax", mm_pos, fit_scaler(rows.filter(train), "minmax", mm_pos, "Group")),
    ]
    scaled = apply_scalers(rows, fitted, "Group")
    predicted = models.logistic(scaled, "Group", "Scaled", train)
    test_rows = predicted.filter(~train).select(
        "Outcome", (F.col("Predicted_Label") - 1).cast("int").alias("Predicted"),
    )
    return classification_report(test_rows)

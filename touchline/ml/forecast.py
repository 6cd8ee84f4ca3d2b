"""Forecasts with the mixed-scaling logistic regression: matches still to be played, and
past seasons as they could have been forecast at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.ml import models
from touchline.ml.linear import argmax_column, fit_logistic, with_probabilities
from touchline.ml.prepare import LABEL_OFFSET, assemble_features, scale_features
from touchline.plans.features import FEATURES
from touchline.session import checkpoint_root


def predict_unplayed(features: DataFrame, unplayed: DataFrame) -> DataFrame:
    """Class probabilities of every unplayed match, learned from all complete played ones.

    All four predictions are NULL where a feature is.
    """
    past = assemble_features(features).select(F.lit(True).alias("Known"), "Label", "Features", F.lit(None).cast("string").alias("Match_Path"))
    vector = F.array(*[F.col(c).cast("double") for c in FEATURES])
    coming = unplayed.select(F.lit(False).alias("Known"), F.lit(None).cast("double").alias("Label"), vector.alias("Features"), "Match_Path")
    checkpoint_root(features.sparkSession)
    rows = past.unionByName(coming).withColumn("Group", F.lit("All")).checkpoint()
    scaled = scale_features(rows, "mixed", F.col("Known"), "Group")
    params = fit_logistic(scaled, "Group", train=F.col("Known"), summed=True)
    found = with_probabilities(scaled.filter(~F.col("Known")), params, "Group")
    complete = F.forall("Features", lambda v: v.isNotNull())
    value = lambda c: F.when(complete, c)
    found = found.select(
        "Match_Path", value(F.col("_p2")).alias("Home_Win"), value(F.col("_p1")).alias("Draw"), value(F.col("_p0")).alias("Away_Win"),
        value(argmax_column([F.col(f"_p{a}") for a in range(3)]) - LABEL_OFFSET).cast("int").alias("Predicted"))
    return unplayed.select("Match_Path", "League", "Season", "Round", "Home_Team", "Away_Team").join(found, "Match_Path")


def season_backtest(features: DataFrame, min_train: int = 50) -> DataFrame:
    """Accuracy on every season after the first of a model trained on all earlier ones.

    A row counts as a test row of its own season and as a training row of every later
    one, so that all seasons are scaled, fitted and scored in the same jobs.
    """
    checkpoint_root(features.sparkSession)
    # Everything below reads the saved rows, so the features are made once.
    features = features.checkpoint()
    rows = assemble_features(features).join(features.select("Link", "Season"), "Link")
    seasons = sorted(r[0] for r in rows.select("Season").distinct().collect())
    later = F.filter(F.array(*map(F.lit, seasons[1:])).cast("array<int>"), lambda s: s >= F.col("Season"))
    rows = rows.withColumn("Tested", F.explode(later)).withColumns({"Train": F.col("Season") < F.col("Tested"), "Group": F.col("Tested").cast("string")})
    rows = rows.checkpoint()
    stats = rows.filter("Train").groupBy("Group").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("Label").alias("k")).collect()
    fit = F.col("Train") & F.col("Group").isin([r["Group"] for r in stats if r["n"] >= min_train and r["k"] > 1])
    predicted = models.logistic(scale_features(rows, "mixed", F.col("Train"), "Group"), "Group", "Scaled", fit)
    train, test, hit = F.col("Train"), ~F.col("Train"), (F.col("Predicted_Label") == F.col("Label")).cast("double")
    counts = [F.struct(F.count_if(train & (F.col("Outcome") == o)).alias("n"), F.lit(o).alias("o"), F.count_if(test & (F.col("Outcome") == o)).alias("t")) for o in (-1, 0, 1)]
    return predicted.groupBy(F.col("Tested").alias("Season")).agg(
        F.count_if(train).alias("Train_Rows"), F.count_if(test).alias("Test_Rows"),
        F.avg(F.when(train, hit)).alias("Train_Accuracy"), F.avg(F.when(test, hit)).alias("Test_Accuracy"),
        (F.greatest(*counts)["t"] / F.count_if(test)).alias("Baseline_Accuracy"))

"""Gaussian naive Bayes on standardized features, as one aggregate and one expression."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.ml.prepare import assemble_features, scale_features, split_train_test
from touchline.plans.features import FEATURES
from touchline.session import checkpoint_root

SMOOTHING = 1e-9  # added to every variance


def fit_classes(train: DataFrame, size: int, features: str = "Scaled") -> list[tuple[int, int, list[float], list[float]]]:
    """(outcome, rows, means, variances) of each class in `train`, by outcome."""
    x = [F.col(features)[i] for i in range(size)]
    classes = train.groupBy("Outcome").agg(
        F.count("*").alias("n"), F.array(*map(F.avg, x)).alias("means"), F.array(*map(F.var_pop, x)).alias("variances"))
    return sorted((r["Outcome"], r["n"], r["means"], [v + SMOOTHING for v in r["variances"]]) for r in classes.collect())


def predicted_outcome(classes: list[tuple[int, int, list[float], list[float]]], features: str = "Scaled") -> Column:
    """The outcome with the greatest posterior, ties by smallest; NULL without classes."""
    if not classes:
        return F.lit(None).cast("int")
    scores = []
    for outcome, n, means, variances in classes:
        start = math.log(n) - sum(map(math.log, variances)) / 2
        far = sum(((F.col(features)[i] - m) * (F.col(features)[i] - m) / (2 * v) for i, (m, v) in enumerate(zip(means, variances))), F.lit(0.0))
        scores.append(F.struct((F.lit(start) - far).alias("score"), F.lit(-outcome).alias("order")))
    return -F.array_max(F.array(*scores))["order"]


def naive_bayes_outcome(features: DataFrame) -> DataFrame:
    """Train and test accuracy, in one row. Scaler and model see training rows only."""
    checkpoint_root(features.sparkSession)
    rows = split_train_test(assemble_features(features)).checkpoint()
    train = F.col("Split") == "train"
    scaled = scale_features(rows, "standard", train)
    hit = (predicted_outcome(fit_classes(scaled.filter(train), len(FEATURES))) == F.col("Outcome")).cast("double")
    return scaled.agg(
        F.avg(F.when(train, hit)).alias("Train_Accuracy"), F.avg(F.when(~train, hit)).alias("Test_Accuracy"),
        F.count_if(train).alias("Train_Rows"), F.count_if(~train).alias("Test_Rows"),
    ).select(F.lit("NaiveBayes").alias("Model"), "*")

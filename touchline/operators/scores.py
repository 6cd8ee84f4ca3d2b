"""Model-score tables and their comparisons: rating-rule stand-in scores,
overfitting gaps, shortlists, rankings, best model per league, long form for
charts, and classification reports of predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RULE_THRESHOLDS = (0, 2, 4, 6, 8)
CLASSES = (-1, 0, 1)


def rating_rule(diff: Column, t: float) -> Column:
    """1 if the rating difference exceeds t, -1 if below -t, else 0."""
    return F.when(diff > t, 1).when(diff < -t, -1).otherwise(0)


def rating_rule_scores(features: DataFrame, thresholds: Sequence[int] = RULE_THRESHOLDS) -> DataFrame:
    """Train and test accuracy of rating-difference rules per league and overall.

    Test rows are those whose Round is divisible by 5. Rule 'Elo_t<t>' predicts
    a home win when Elo_home - Elo_away > t, a home loss when < -t, else a draw.
    One aggregate per league computes all rules; the 'All' row sums them.
    """
    diff = F.col("Elo_home") - F.col("Elo_away")
    test = (F.col("Round") % 5) == 0
    aggs = [F.count_if(~test).alias("n_train"), F.count_if(test).alias("n_test")]
    for t in thresholds:
        hit = rating_rule(diff, t) == F.col("Outcome")
        aggs += [F.count_if(~test & hit).alias(f"tr{t}"), F.count_if(test & hit).alias(f"te{t}")]
    per = features.groupBy("League").agg(*aggs)
    overall = per.agg(*[F.sum(c).alias(c) for c in per.columns if c != "League"]).select(
        F.lit("All").alias("League"), "*",
    )
    both = per.unionByName(overall)
    structs = [
        F.struct(
            F.lit(f"Elo_t{t}").alias("Model"),
            F.when(F.col("n_train") > 0, F.col(f"tr{t}") / F.col("n_train")).alias("Train_Accuracy"),
            F.when(F.col("n_test") > 0, F.col(f"te{t}") / F.col("n_test")).alias("Test_Accuracy"),
        )
        for t in thresholds
    ]
    return both.select("League", F.inline(F.array(*structs)))


def overfit_gap(scores: DataFrame) -> DataFrame:
    """Training minus test accuracy per league and model."""
    return scores.select(
        "League", "Model", "Train_Accuracy", "Test_Accuracy",
        (F.col("Train_Accuracy") - F.col("Test_Accuracy")).alias("Acc_Delta"),
    )


def exclude_models(scores: DataFrame, names: Sequence[str]) -> DataFrame:
    """Score rows of every model not named (exact, case-sensitive)."""
    return scores.filter(~F.col("Model").isin(list(names)))


def rank_scores(scores: DataFrame, model: str) -> DataFrame:
    """One model's rows ranked by test accuracy (best first, NULL last; ties by league)."""
    rows = scores.filter(F.col("Model") == model)
    w = Window.partitionBy("Model").orderBy(F.desc_nulls_last("Test_Accuracy"), F.asc("League"))
    return rows.select(
        F.row_number().over(w).cast("int").alias("Rank"), "League", "Model", "Train_Accuracy", "Test_Accuracy",
    )


def best_model_per_league(scores: DataFrame) -> DataFrame:
    """Per league, the model with the highest test accuracy (ties by model name).

    An aggregate (max over a sort-key struct), so each league costs one partial
    row per task.
    """
    rows = scores.filter(F.col("Test_Accuracy").isNotNull())
    best = rows.groupBy("League").agg(
        F.min(F.struct(
            (-F.col("Test_Accuracy")).alias("t"), F.col("Model").alias("m"),
            F.col("Train_Accuracy").alias("tr"),
        )).alias("_b")
    )
    return best.select(
        "League", F.col("_b.m").alias("Model"), F.col("_b.tr").alias("Train_Accuracy"),
        (-F.col("_b.t")).alias("Test_Accuracy"),
    )


def melt_scores(scores: DataFrame) -> DataFrame:
    """Train and test accuracy as (Model, Variable) means over leagues, with counts."""
    long = scores.unpivot(["League", "Model"], ["Train_Accuracy", "Test_Accuracy"], "Variable", "Value")
    return long.groupBy("Model", "Variable").agg(
        F.count("Value").alias("Rows"), F.avg("Value").alias("Mean_Value"),
    )


def classification_report(predictions: DataFrame, truth: str = "Outcome", predicted: str = "Predicted",
                          classes: Sequence[int] = CLASSES) -> DataFrame:
    """Precision, recall, F1 and support per class, macro and weighted means, accuracy.

    One aggregate over the predictions gives every count; the report rows are
    built from that single row.
    """
    y, p = F.col(truth), F.col(predicted)
    aggs = [F.count(F.lit(1)).alias("n"), F.count_if(y == p).alias("correct")]
    for i, c in enumerate(classes):
        aggs += [
            F.count_if(y == c).alias(f"s{i}"),
            F.count_if(p == c).alias(f"p{i}"),
            F.count_if((y == c) & (p == c)).alias(f"tp{i}"),
        ]
    counts = predictions.agg(*aggs)

    def ratio(a: Column, b: Column) -> Column:
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    per = []
    for i, _ in enumerate(classes):
        prec = ratio(F.col(f"tp{i}"), F.col(f"p{i}"))
        rec = ratio(F.col(f"tp{i}"), F.col(f"s{i}"))
        f1 = F.when((prec + rec) > 0, 2 * prec * rec / (prec + rec)).otherwise(F.lit(0.0))
        per.append((prec, rec, f1, F.col(f"s{i}")))
    k = len(classes)
    macro = [sum(x[j] for x in per) / k for j in range(3)]
    weighted = [ratio(sum(x[j] * x[3] for x in per), F.col("n")) for j in range(3)]
    rows = [
        F.struct(F.lit(str(c)).alias("Class"), pr.alias("Precision"), rc.alias("Recall"), f.alias("F1"),
                 s.cast("long").alias("Support"))
        for c, (pr, rc, f, s) in zip(classes, per)
    ]
    rows.append(F.struct(F.lit("macro avg").alias("Class"), macro[0].alias("Precision"), macro[1].alias("Recall"),
                         macro[2].alias("F1"), F.col("n").cast("long").alias("Support")))
    rows.append(F.struct(F.lit("weighted avg").alias("Class"), weighted[0].alias("Precision"),
                         weighted[1].alias("Recall"), weighted[2].alias("F1"), F.col("n").cast("long").alias("Support")))
    rows.append(F.struct(F.lit("accuracy").alias("Class"), F.lit(None).cast("double").alias("Precision"),
                         F.lit(None).cast("double").alias("Recall"), ratio(F.col("correct"), F.col("n")).alias("F1"),
                         F.col("n").cast("long").alias("Support")))
    return counts.select(F.inline(F.array(*rows)))

"""Binary classification metrics. Inputs have a ``label`` of 0 or 1 and a ``probability``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsignal.functions.values import predicted_label, ratio_or_zero, risk_score
from wardsignal.operators.statistics import rank_values


def binary_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ROC AUC, precision, recall and confusion matrix counts, per group or overall.

    The AUC is exact, with ties counting half, whereas Spark ML's evaluator bins the curve. It is
    null if either class is absent.
    """
    is_case = F.col("label") == 1
    ranked = rank_values(
        scored, "probability", by, {"cases": is_case, "controls": ~is_case}
    )
    u_statistic = "sum(double(cases) * (controls_before + controls / 2))"
    counts = (
        ranked.withColumn("prediction", predicted_label("value"))
        .groupBy(*by)
        .agg(
            F.expr(
                f"try_divide({u_statistic}, double(sum(cases)) * sum(controls)) AS auc"
            ),
            F.expr("zeroifnull(sum(cases * prediction)) AS tp"),
            F.expr("zeroifnull(sum(controls * prediction)) AS fp"),
            F.expr("zeroifnull(sum(cases * (1 - prediction))) AS fn"),
            F.expr("zeroifnull(sum(controls * (1 - prediction))) AS tn"),
        )
    )
    return counts.select(
        *by,
        F.expr("tp + fp + fn + tn AS anchors"),
        F.expr("tp + fn AS cases"),
        "auc",
        ratio_or_zero("tp", F.expr("tp + fp")).alias("precision"),
        ratio_or_zero("tp", F.expr("tp + fn")).alias("recall"),
        *("tp", "fp", "fn", "tn"),
    )


def confusion_counts(scored: DataFrame) -> DataFrame:
    """Count ``anchors`` per label and prediction. The result always has four rows."""
    cells = ", ".join(
        f"struct({label} AS label, {prediction} AS prediction,"
        f" count_if(label = {label} AND prediction = {prediction}) AS anchors)"
        for label in (0, 1)
        for prediction in (0, 1)
    )
    predictions = scored.select(
        "label", predicted_label("probability").alias("prediction")
    )
    return predictions.selectExpr(f"array({cells}) AS cells").selectExpr(
        "inline(cells)"
    )


def classification_report(scored: DataFrame) -> DataFrame:
    """Compute precision, recall, F1 and support for classes '0' and '1' and a weighted 'total'."""
    class_counts = (
        confusion_counts(scored)
        .withColumn("class", F.explode(F.lit([0, 1])))
        .groupBy("class")
        .agg(
            F.expr("sum(if(label = class, anchors, 0)) AS support"),
            F.expr("sum(if(prediction = class, anchors, 0)) AS predicted"),
            F.expr("sum(if(label = class AND prediction = class, anchors, 0)) AS hits"),
        )
    )
    metrics = {
        "precision": ratio_or_zero("hits", "predicted"),
        "recall": ratio_or_zero("hits", "support"),
        "f1": ratio_or_zero(2 * F.col("hits"), F.expr("predicted + support")),
    }
    # A class with no support has no true positives, so weighting by support leaves its metrics at 0.
    return (
        class_counts.withColumn(
            "class_name", F.expr("explode(array(string(class), 'total'))")
        )
        .groupBy("class_name")
        .agg(
            *(
                ratio_or_zero(F.sum(metric * F.col("support")), F.sum("support")).alias(
                    name
                )
                for name, metric in metrics.items()
            ),
            F.sum("support").alias("support"),
        )
    )


def score_distribution(scored: DataFrame) -> DataFrame:
    """Return anchor count, case count and mean probability per score 0-10 (always 11 rows)."""
    all_scores = scored.sparkSession.range(0, 11, 1, 1).selectExpr("int(id) AS score")
    return (
        scored.select(risk_score("probability").alias("score"), "label", "probability")
        .unionByName(all_scores, allowMissingColumns=True)
        .groupBy("score")
        .agg(
            F.count("probability").alias("anchors"),
            F.expr("count_if(label = 1) AS cases"),
            F.avg("probability").alias("mean_probability"),
        )
    )


def threshold_table(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute alert counts, precision and recall at ``score >= threshold`` for thresholds 0-10."""
    return (
        scored.groupBy(*by, "score", "label")
        .count()
        .withColumn("threshold", F.expr("explode(sequence(0, 10))"))
        .groupBy(*by, "threshold")
        .agg(
            F.sum("count").alias("scored"),
            F.expr("sum(count * label) AS cases"),
            F.expr("sum(if(score >= threshold, count, 0)) AS alerts"),
            F.expr("sum(if(score >= threshold, count * label, 0)) AS true_alerts"),
        )
        .withColumn("precision", ratio_or_zero("true_alerts", "alerts"))
        .withColumn("recall", ratio_or_zero("true_alerts", "cases"))
    )

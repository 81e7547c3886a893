"""Feature profiling and preprocessing: cleaning, imputation, scaling and train/test splitting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsignal.config import DEFAULT_STUDY, Study
from wardsignal.models.chained import impute_by_chained_regressions
from wardsignal.operators import impute, model_input, statistics
from wardsignal.operators.features import ANCHOR_KEYS, anchor_features
from wardsignal.sources.literals import create_local_dataframe
from wardsignal.sources.records import open_records
from wardsignal.sources.sinks import write_report
from wardsignal.sources.workspace import resolve_output_dir, stage


def feature_summary(
    spark: SparkSession, source: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the count, mean, standard deviation and quartiles of each raw feature by label."""
    features_df = anchor_features(
        open_records(spark, source), study, study.all_features
    )
    long_df = statistics.to_long(features_df, study.all_features, ["label"])
    return statistics.describe(long_df, "value", ["label", "feature"])


def feature_value_counts(
    spark: SparkSession, source: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute value counts of the flag and drug count features by label."""
    columns = ["is_male", *study.history_rules, *study.drug_groups]
    features_df = anchor_features(open_records(spark, source), study, columns)
    return statistics.value_counts(features_df, columns, ["label"])


def count_by_race(
    spark: SparkSession, source: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count model input rows by race to describe the cohort. Race is not a model feature."""
    input_df = model_input.model_rows(open_records(spark, source), study, "race")
    return (
        input_df.filter("race IS NOT NULL")
        .groupBy("race")
        .agg(
            F.count("*").alias("anchors"),
            F.expr("count_if(label = 1) AS cases"),
            F.expr("count_if(label = 0) AS controls"),
        )
    )


def feature_missingness(
    spark: SparkSession, source: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the null rate of each vital feature to decide which ones can be modeled."""
    features_df = anchor_features(
        open_records(spark, source), study, study.vital_columns
    )
    null_rates_df = statistics.compute_null_rates(
        features_df, study.vital_columns, ["label"]
    )
    return null_rates_df.withColumnRenamed("size", "anchors")


def feature_missing_patterns(
    spark: SparkSession, source: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count null patterns to show which vital features tend to be missing together."""
    features_df = anchor_features(
        open_records(spark, source), study, study.vital_columns
    )
    patterns_df = statistics.count_null_patterns(
        features_df, study.vital_columns, ["label"]
    )
    return patterns_df.withColumnRenamed("count", "anchors")


def model_rows(
    spark: SparkSession, source: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the model input: anchors with vitals, excluding controls with missing values."""
    return model_input.model_rows(open_records(spark, source), study)


def train_test_split(
    spark: SparkSession,
    source: str,
    *,
    test_share: float = model_input.DEFAULT_TEST_SHARE,
    seed: int = model_input.DEFAULT_SEED,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Assign each model input row to the training or test set. No stay appears in both."""
    features_df = anchor_features(
        open_records(spark, source), study, study.modeled_vital_columns
    )
    usable_df = model_input.filter_usable_rows(features_df, study).select(*ANCHOR_KEYS)
    return model_input.with_split(usable_df, test_share, seed)


def impute_median(
    spark: SparkSession, source: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Impute missing age and vitals with the median, which is robust to outliers."""
    columns = ["age", *study.vital_columns]
    features_df = stage(anchor_features(open_records(spark, source), study, columns))
    return impute.fill_medians(features_df, columns).drop("encntr_id")


def impute_regression(
    spark: SparkSession,
    source: str,
    *,
    response: str = "hr_mean",
    predictors: Sequence[str] = ("age", "rr_mean"),
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Impute a rarely charted feature by linear regression, dropping rows with null predictors."""
    features_df = anchor_features(
        open_records(spark, source), study, [response, *predictors]
    )
    usable_df = stage(features_df.dropna(subset=list(predictors)))
    imputed_df = impute.fill_by_regression(usable_df, response, predictors)
    return imputed_df.select("anchor_id", response, "was_filled", "r_squared")


def impute_chained(
    spark: SparkSession,
    source: str,
    *,
    penalty: float = 0.1,
    max_rounds: int = 200,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Impute missing age and vitals with chained ridge regressions, iterating until convergence.

    The job fails if imputation does not converge within ``max_rounds``. Writes the iteration count
    and the number of imputed values per column to ``filled_cells``.
    """
    columns = ["age", *study.vital_columns]
    features_df = stage(
        anchor_features(open_records(spark, source), study, columns).drop("encntr_id")
    )
    imputation = impute_by_chained_regressions(
        features_df, columns, penalty=penalty, max_rounds=max_rounds
    )
    report_rows = [
        (*feature_and_count, imputation.rounds)
        for feature_and_count in imputation.cells.items()
    ]
    report_df = create_local_dataframe(
        spark, report_rows, "feature string, filled_cells long, rounds int"
    )
    write_report(
        report_df, f"{resolve_output_dir(spark, output, 'imputation')}/filled_cells"
    )
    return imputation.rows


def standardized_features(
    spark: SparkSession, source: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the model input with every feature imputed and scaled to mean 0 and variance 1."""
    input_df = stage(model_input.model_rows(open_records(spark, source), study))
    return impute.standardize(input_df, study.model_features).drop("encntr_id")

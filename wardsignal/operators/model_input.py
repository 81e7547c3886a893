"""Filter raw features into model input and assign train/test splits and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsignal.config import Study
from wardsignal.functions.values import seeded_uniform
from wardsignal.operators.features import anchor_features
from wardsignal.sources.records import Records

DEFAULT_SEED = 0
DEFAULT_TEST_SHARE = 0.3

# Controls with a null in any of these columns are dropped. Cases are exempt because they are rare.
REQUIRED_IN_CONTROLS = ("pulse_mean", "rr_mean", "map_mean", "temp_mean", "spo2_mean")


def drop_empty_vitals(features: DataFrame, study: Study) -> DataFrame:
    """Drop rows whose modeled vitals sum to zero, including all-null and all-zero rows."""
    total = " + ".join(
        f"zeroifnull({column})" for column in study.modeled_vital_columns
    )
    return features.filter(f"{total} <> 0")


def drop_incomplete_controls(features: DataFrame) -> DataFrame:
    is_complete = " AND ".join(
        f"{column} IS NOT NULL" for column in REQUIRED_IN_CONTROLS
    )
    return features.filter(f"label = 1 OR ({is_complete})")


def filter_usable_rows(features: DataFrame, study: Study) -> DataFrame:
    return drop_incomplete_controls(drop_empty_vitals(features, study))


def model_rows(records: Records, study: Study, *extra_columns: str) -> DataFrame:
    """Return usable anchors with the model features. Null imputation is left to each model."""
    columns = [*study.model_features, *extra_columns]
    return filter_usable_rows(anchor_features(records, study, columns), study)


def with_split(
    rows: DataFrame, test_share: float = DEFAULT_TEST_SHARE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``is_test``, splitting by stay because anchors from the same stay are correlated."""
    if not 0 <= test_share <= 1:
        raise ValueError("test_share must lie between 0 and 1")
    return rows.withColumn(
        "is_test", seeded_uniform("encntr_id", seed, "split") < test_share
    )


def with_folds(rows: DataFrame, num_folds: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add a zero-based ``fold``, assigning all rows of a stay to the same fold."""
    if num_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    random_value = seeded_uniform("encntr_id", seed, "fold")
    return rows.withColumn("fold", F.floor(random_value * num_folds).cast("int"))

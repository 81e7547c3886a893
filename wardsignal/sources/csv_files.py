"""CSV export and import that preserves strings exactly and distinguishes null from empty."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardsignal.sources.outputs import replacing
from wardsignal.sources.sinks import check_safe_to_overwrite
from wardsignal.sources.workspace import stage

# RFC 4180 quoting, no trimming, and a fixed line separator to preserve embedded line breaks.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_COHORT_LABELS = {"cases": 1, "controls": 0}


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV, writing nulls as empty fields and empty strings as ``""``."""
    check_safe_to_overwrite(rows.sparkSession, path)
    with replacing(rows.sparkSession, path) as staging_dir:
        rows.write.options(**_CSV_OPTIONS).csv(staging_dir)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read ``write_csv`` output. A header or value that does not match ``schema`` fails the job."""
    # Use a null marker that matches no real value, so only unquoted empty fields are read as null.
    strict_options = {
        "enforceSchema": False,
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    }
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, **strict_options, multiLine=True)
        .csv(path)
    )


def write_cohort_csv(features_df: DataFrame, folder: str) -> None:
    """Write cases and controls as separate datasets, dropping the redundant label column."""
    for cohort, label in _COHORT_LABELS.items():
        write_csv(
            features_df.filter(F.col("label") == label).drop("label"),
            f"{folder}/{cohort}",
        )


def read_cohort_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Union the case and control datasets under ``schema``, restoring each cohort's label.

    The files are parsed eagerly and in full, so malformed input is rejected before it is used.
    """
    file_schema = StructType([field for field in schema if field.name != "label"])
    cases_df, controls_df = (
        read_csv(spark, f"{folder}/{cohort}", file_schema).withColumn(
            "label", F.lit(label)
        )
        for cohort, label in _COHORT_LABELS.items()
    )
    return stage(cases_df.unionByName(controls_df).select(*schema.names))

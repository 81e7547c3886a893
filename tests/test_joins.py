"""Tests for code lookup joins against hand-computed rows."""

import pytest

from tests.comparing import assert_same_rows
from wardsignal.operators.joins import decode_wide
from wardsignal.sources.literals import create_local_dataframe

TEXT_COLUMNS = ["display", "description"]


def make_code_lookup_df(spark):
    entries = [
        ("0", None, None),
        ("1", "ICU", "Intensive care"),
        ("2", "B2", "Bed two"),
    ]
    return create_local_dataframe(
        spark, entries, "code_value string, display string, description string"
    )


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_decode_wide_handles_null_unknown_and_duplicate_codes(
    spark, configure, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    expected = [
        ("a", "1", "2", "ICU", "B2", "Intensive care", "Bed two"),
        ("a", "1", "2", "ICU", "B2", "Intensive care", "Bed two"),
        ("b", "1", "1", "ICU", "ICU", "Intensive care", "Intensive care"),
        ("c", "0", "2", None, "B2", None, "Bed two"),
        ("d", None, "2", None, "B2", None, "Bed two"),
        ("e", "9", None, None, None, None, None),
    ]
    df = create_local_dataframe(
        spark, [row[:3] for row in expected], "id string, u_cd string, b_cd string"
    )
    decoded_df = decode_wide(
        df, make_code_lookup_df(spark), {"u_cd": "unit", "b_cd": "bed"}, TEXT_COLUMNS
    )
    assert decoded_df.columns[3:] == [
        f"{prefix}_{column}" for column in TEXT_COLUMNS for prefix in ("unit", "bed")
    ]
    assert_same_rows(decoded_df.collect(), expected)

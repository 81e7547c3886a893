"""Tests for column expressions against hand-computed values."""

import pytest
from pyspark.sql import functions as F

from wardsignal import Study
from wardsignal.config import ChartRule
from wardsignal.functions import clock, predicates, sql_text, text, values
from wardsignal.sources.literals import create_local_dataframe


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, data_type, inputs):
        df = create_local_dataframe(
            spark, [(value,) for value in inputs], f"x {data_type}"
        )
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


def test_to_number_parses_only_plain_decimals(evaluate):
    valid_cases = {
        " 88 ": 88.0,
        "+72": 72.0,
        "064": 64.0,
        "37.": 37.0,
        ".5": 0.5,
        "-1.25": -1.25,
    }
    # Synthetic examples of malformed result values.
    invalid_inputs = [
        "",
        " ",
        ".",
        "+",
        "NaN",
        "Infinity",
        "12d",
        "1e2",
        "36,8",
        "７２",
        "1.2.3",
        "80\n",
    ]
    invalid_inputs += ["\t80", "8 0", "1" * 30_000 + "x", None]
    assert evaluate(values.to_number("x"), "string", valid_cases) == list(
        valid_cases.values()
    )
    assert evaluate(values.to_number("x"), "string", invalid_inputs) == [None] * len(
        invalid_inputs
    )


@pytest.mark.parametrize(
    ("numbers", "mean"),
    [
        ([36.8, 36.9], 36.85),
        ([0.1, 0.2, 0.3, None], 0.2),
        ([1e-9, 3e-9], 2e-9),
        ([None], None),
    ],
)
def test_mean_of_decimals_is_exact(evaluate, numbers, mean):
    assert evaluate(values.exact_mean("x"), "double", numbers) == [mean]


def test_mean_handles_very_large_values(evaluate):
    assert evaluate(values.exact_mean("x"), "double", [1e60, 3e60]) == [
        pytest.approx(2e60)
    ]


def test_round_decimal_rounds_half_away_from_zero(evaluate):
    inputs = [36.85, 36.849999999999994, -0.25, 36.8499, None]
    expected = [36.9, 36.9, -0.3, 36.8, None]
    assert evaluate(values.round_decimal("x", 1), "double", inputs) == expected


def test_risk_score_rounds_half_up(evaluate):
    assert evaluate(values.risk_score("x"), "double", [0.04, 0.25, 0.45, 0.95]) == [
        0,
        3,
        5,
        10,
    ]


def test_predicted_label_is_zero_at_threshold(evaluate):
    assert evaluate(values.predicted_label("x"), "double", [0.5, 0.5001]) == [0, 1]


def test_seeded_samples_are_uniform_and_uncorrelated(spark):
    key = F.col("id").cast("string")
    samples_df = spark.range(20_000).select(
        values.seeded_uniform(key, 0, "split").alias("a"),
        values.seeded_uniform(key, 1, "split").alias("b"),
        values.seeded_uniform(key, 0, "fold").alias("c"),
    )
    fraction, *correlations = samples_df.selectExpr(
        "avg(int(a < 0.3))", "corr(a, b)", "corr(a, c)"
    ).first()
    assert fraction == pytest.approx(0.3, abs=0.015)
    assert correlations == pytest.approx([0, 0], abs=0.03)


def test_ordinal_hour_truncates_toward_zero(evaluate):
    start_ms = 1_000_000_000_999
    offset_seconds = [-7200, -5400, -1, 0, 3599, 3600]
    timestamps = [1_000_000_000_000 + 1000 * offset for offset in offset_seconds]
    assert evaluate(clock.ordinal_hour("x", F.lit(start_ms)), "long", timestamps) == [
        -1,
        0,
        0,
        1,
        1,
        2,
    ]


def test_format_timestamp_uses_utc_before_epoch_and_in_dst_gap(evaluate):
    timestamps = [-1, clock.instant_ms("2016:3:13:2:30") + 999, None]
    expected = ["1969-12-31 23:59:59", "2016-03-13 02:30:00", None]
    assert evaluate(clock.format_timestamp("x"), "long", timestamps) == expected


def test_age_is_calendar_year_difference(evaluate):
    new_year_ms = clock.instant_ms("2016:1:1")
    birth_timestamps = [new_year_ms - 1, new_year_ms, -1, None]
    assert evaluate(
        clock.age_years("x", F.lit(new_year_ms)), "long", birth_timestamps
    ) == [1, 0, 47, None]


@pytest.mark.parametrize(
    "bad", ["2016:8", "2016-8-5", "2016:2:30", "2016:8:5:24", "2016:8:5\n", ""]
)
def test_rejects_malformed_timestamps(evaluate, bad):
    assert evaluate(clock.to_epoch_ms("x"), "string", [bad]) == [None]
    with pytest.raises(ValueError):
        clock.instant_ms(bad)


def test_column_and_scalar_timestamp_parsers_agree(evaluate):
    cases = {
        "1970:1:2": 86_400_000,
        "1970:01:01:3": 10_800_000,
        "2016:8:5:12:45": 1470401100000,
    }
    assert evaluate(clock.to_epoch_ms("x"), "string", cases) == list(cases.values())
    assert [clock.instant_ms(timestamp) for timestamp in cases] == list(cases.values())


def test_tokenizes_call_reasons(evaluate):
    # Synthetic call reasons.
    cases = {
        "Staff concern for patient, Low BP, Other: fell, dizzy": [
            "staff concern for patient",
            "low bp",
            "other: fell, dizzy",
        ],
        ' "Low BP,,\tlow bp ," ': ["low bp", "low bp"],
        "Other:": [],
        "Other: ": ["other: "],
        'OTHER: "a" other: b': ["other: a"],
    }
    assert evaluate(text.tokenize_reasons("x"), "string", cases) == list(cases.values())


def test_extract_drug_name_strips_eight_character_prefix(evaluate):
    keys = ["ABCDEFG!d001", "short", None]
    assert evaluate(text.extract_drug_name("x"), "string", keys) == ["d001", "", None]


def test_is_in_escapes_sql_string_literals(evaluate):
    literals = ["it's", "back\\slash", "\\'", "%"]
    assert evaluate(sql_text.is_in("x", literals), "string", [*literals, "its"]) == [
        True
    ] * 4 + [False]
    assert evaluate(sql_text.is_in("x", []), "string", ["a"]) == [False]


def test_events_with_null_validity_fields_are_invalid(spark):
    open_ended_ms = 4_000_000_000_001
    rows = [(open_ended_ms, "1", "1"), (open_ended_ms - 1, "1", "1"), (None, "1", "1")]
    rows += [(open_ended_ms, status, "1") for status in ("31", "36", None)]
    rows += [(open_ended_ms, "1", event_class) for event_class in ("654645", None)]
    schema = "valid_until_dt_tm long, result_status_cd string, event_class_cd string"
    valid_df = create_local_dataframe(spark, rows, schema).filter(
        predicates.is_valid_event(Study())
    )
    assert [tuple(row) for row in valid_df.collect()] == rows[:1]


def test_study_overrides_from_json():
    rules = {"fell": {"codes": ["7"], "values": ["Yes"]}}
    study = Study.from_dict(
        {"gap_h": 2, "drug_groups": {"g": ["1"]}, "history_rules": rules}
    )
    assert study.training_window_ms == 11 * 3_600_000
    assert study.history_rules == {"fell": ChartRule(("7",), ("Yes",))}
    assert study.model_features[:3] == ["age", "is_male", "fell"]
    assert len(Study().model_features) == 27


@pytest.mark.parametrize(
    "bad", [{"gap_h": 13}, {"medications": "dose"}, {"scoring_windows": 0}]
)
def test_study_rejects_invalid_config(bad):
    with pytest.raises(ValueError):
        Study(**bad)

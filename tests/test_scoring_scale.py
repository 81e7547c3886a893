"""Scoring jobs do not shuffle chart events that are not being scored."""

from types import SimpleNamespace

import pytest

from tests.hospital import PULSE, STUDY, HospitalBuilder
from tests.measuring import collect_shuffle_metrics
from wardsignal import open_records
from wardsignal.models.families import BoostedTrees
from wardsignal.models.risk_model import RiskModel
from wardsignal.plans import scoring
from wardsignal.streaming import risk_scores

JOBS = [
    ("risk_report", 3),
    ("score_explanations", 81),
    ("risk_report_changes", 3),
]


@pytest.fixture(scope="module")
def ward(spark, tmp_path_factory):
    """Build a toy model, a long stay with one pulse per window, and a short stay with 10,000."""
    hospital = HospitalBuilder(tmp_path_factory.mktemp("ward"))
    hospital.stay("1", 100)
    hospital.stay("2", 20)
    for hour in (1, 13, 25):
        hospital.event("1", PULSE, hour, 70)
    for i in range(10_000):
        hospital.event("2", PULSE, 1 + i % 16, 70)
    training_df = spark.range(40).selectExpr(
        *(
            "string(id) AS anchor_id",
            "string(id) AS encntr_id",
            "int(id > 20) AS label",
        ),
        *(f"double(id) AS {name}" for name in STUDY.model_features),
    )
    model_path = str(tmp_path_factory.mktemp("model"))
    RiskModel.train(training_df, STUDY, BoostedTrees(trees=2)).save(spark, model_path)
    return SimpleNamespace(source=hospital.write(), model=model_path)


@pytest.mark.parametrize(("job", "size"), JOBS)
def test_unscored_readings_are_not_shuffled(spark, configure, ward, job, size):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def run():
        assert (
            len(getattr(scoring, job)(spark, ward.source, model=ward.model).collect())
            == size
        )

    assert sum(task.rows_written for task in collect_shuffle_metrics(spark, run)) < 1000


def test_alert_thresholds_does_not_shuffle_unscored_readings(spark, configure, ward):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def run():
        assert scoring.alert_thresholds(spark, ward.source, model=ward.model).collect()

    assert sum(task.rows_written for task in collect_shuffle_metrics(spark, run)) < 1000


def test_micro_batch_shuffles_only_scored_stays(
    spark, configure, ward, tmp_path, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(
        risk_scores, "start_batches", lambda df, _, merge, every: merge(0, df)
    )
    records = open_records(spark, ward.source)
    model = RiskModel.load(spark, ward.model)

    def run():
        events_df = records["clinical_event"]
        live_scores = risk_scores.maintain_risk_scores(
            events_df, records, model, str(tmp_path)
        )
        assert [window.pulse_mean for window in live_scores.rows().collect()] == [
            70
        ] * 3

    assert sum(task.rows_written for task in collect_shuffle_metrics(spark, run)) < 1000

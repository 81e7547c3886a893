"""Jobs that need to train a model compute window features concurrently with training."""

import threading

import pytest

from tests.comparing import assert_same_rows
from tests.hospital import PULSE, STUDY
from wardsignal.models.families import BoostedTrees
from wardsignal.operators import features
from wardsignal.plans import risk_model, scoring

JOBS = [
    ("risk_report", 3),
    ("alert_thresholds", 11),
]


@pytest.mark.parametrize(("job", "size"), JOBS)
def test_features_are_computed_during_training(
    spark, hospital, tmp_path, monkeypatch, job, size
):
    hospital.stay("1")
    for hour, pulse in ((1, 60), (13, 90), (25, 130)):
        hospital.event("1", PULSE, hour, pulse)
    source = hospital.write()
    model_path = str(tmp_path / "model")
    # Synthetic training data in which a high pulse predicts a rapid response call.
    feature_exprs = dict.fromkeys(STUDY.model_features, 0) | {"pulse_mean": "id"}
    training_df = spark.range(50, 150).selectExpr(
        *(
            "string(id) AS anchor_id",
            "string(id) AS encntr_id",
            "int(id > 100) AS label",
        ),
        *(f"double({expr}) AS {name}" for name, expr in feature_exprs.items()),
    )
    barrier = threading.Barrier(2, timeout=60)

    def with_barrier(func):
        def wrapper(*args):
            barrier.wait()
            return func(*args)

        return wrapper

    with monkeypatch.context() as patch:
        patch.setattr(risk_model, "RISK_MODEL_SETTINGS", BoostedTrees(trees=2))
        patch.setattr(risk_model, "model_rows", with_barrier(lambda *_: training_df))
        patch.setattr(
            features, "patient_windows", with_barrier(features.patient_windows)
        )
        actual = getattr(scoring, job)(spark, source, model=model_path).collect()
    assert len(actual) == size
    assert_same_rows(
        actual, getattr(scoring, job)(spark, source, model=model_path).collect()
    )

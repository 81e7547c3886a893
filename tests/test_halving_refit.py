"""Tests that successive halving refits the best candidate concurrently with its final trial."""

import threading

from tests.hospital import STUDY
from wardsignal.models import halving
from wardsignal.models.risk_model import RiskModel
from wardsignal.plans import tuning


def test_refit_runs_concurrently_with_final_round(
    spark, empty_source, tmp_path, monkeypatch
):
    # Synthetic stays in which every feature equals the label.
    df = spark.range(100).selectExpr(
        *(
            "string(id) AS anchor_id",
            "string(id) AS encntr_id",
            "int(id >= 50) AS label",
        ),
        *(f"double(id div 50) AS {name}" for name in STUDY.model_features),
    )
    start_barrier = threading.Barrier(2, timeout=60)

    def wrap_with_barrier(func):
        def wait_and_run(*args):
            start_barrier.wait()
            return func(*args)

        return wait_and_run

    monkeypatch.setattr(tuning, "model_rows", lambda *_: df)
    monkeypatch.setattr(
        halving, "training_set", wrap_with_barrier(halving.training_set)
    )
    monkeypatch.setattr(RiskModel, "train", wrap_with_barrier(RiskModel.train))
    result_df = tuning.tune_by_successive_halving(
        spark, empty_source, grid={"trees": (2,)}, output=str(tmp_path)
    )
    assert [(row.round_nbr, row.trees, row.auc) for row in result_df.collect()] == [
        (1, 2, 1.0)
    ]
    assert RiskModel.load(spark, str(tmp_path / "best")).settings.trees == 2

"""Hyperparameter search by successive halving (Jamieson and Talwalkar, 2016).

Each round keeps the best third of the candidates and triples the number of training stays, so every
round reads about as many rows as a single fit on all stays.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, astuple
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsignal.functions.values import seeded_uniform
from wardsignal.models.encoding import training_set
from wardsignal.models.experiments import (
    build_boosted_paths,
    map_concurrently,
    run_concurrently,
)
from wardsignal.models.families import (
    BoostedPath,
    BoostedTrees,
    fit_constant_model,
    with_probability,
)
from wardsignal.operators.metrics import binary_metrics
from wardsignal.operators.ordered import with_running_totals, sum_of
from wardsignal.sources.sinks import dataset_exists, store_parquet

_REDUCTION_FACTOR = 3


class RoundResult(NamedTuple):
    """A candidate's result in one round.

    ``auc`` is None if the training or validation set lacks either class.
    """

    round_nbr: int
    position: int
    settings: BoostedTrees
    fit_stays: int
    auc: float | None


def count_rounds(settings: int) -> int:
    """Count the rounds for ``settings`` candidates, including the final single-candidate round."""
    return (
        1
        if settings <= 1
        else 1 + count_rounds(math.ceil(settings / _REDUCTION_FACTOR))
    )


def assign_stays_to_rounds(rows: DataFrame, rounds: int, seed: int) -> DataFrame:
    """Assign each stay to validation (``validates``) or to training from its ``first_round`` on.

    A random fifth of the stays, rounded down, is held out for validation. The last round trains on
    the rest, and each earlier round on a random third, rounded up, of the next round's stays.
    """
    random_key = seeded_uniform("encntr_id", seed, "halving")
    stays_df = rows.select("encntr_id").distinct().withColumn("draw", random_key)
    ranked_df = with_running_totals(
        stays_df, [], ["draw", "encntr_id"], {"stays": sum_of("1")}
    )
    train_size_sql = "(stays_total - stays_total div 5)"
    skipped_rounds_sql = " + ".join(
        f"int(stays_before * {_REDUCTION_FACTOR**r} >= {train_size_sql})"
        for r in range(rounds)
    )
    return ranked_df.selectExpr(
        "encntr_id",
        f"stays_before >= {train_size_sql} AS validates",
        f"if(stays_before < {train_size_sql}, 1 + {skipped_rounds_sql}, NULL) AS first_round",
    )


def successive_halving(
    rows: DataFrame,
    features: Sequence[str],
    candidates: Sequence[BoostedTrees],
    output_dir: str,
    on_best_candidate: Callable[[BoostedTrees], None] | None = None,
) -> list[RoundResult]:
    """Run all rounds on materialized ``rows`` with the columns from ``assign_stays_to_rounds``.

    Each round is ranked by descending AUC, with ties broken by hyperparameter order. The last
    result belongs to the best candidate. Each trial writes its validation probabilities to
    ``output_dir`` as soon as it finishes, and trials with existing output are skipped.

    The last round fits only the best candidate, which leaves most cores idle, so
    ``on_best_candidate`` runs concurrently with that round.
    """
    remaining, results = dict(enumerate(sorted(set(candidates), key=astuple))), []
    for round_nbr in range(1, count_rounds(len(remaining)) + 1):
        train_df = rows.filter(f"first_round <= {round_nbr}")
        round_dir = f"{output_dir}/{round_nbr=}"
        validation_df = rows.filter("validates")
        steps = [
            partial(
                _run_missing_trials,
                train_df,
                validation_df,
                features,
                remaining,
                round_dir,
            )
        ]
        if on_best_candidate and len(remaining) == 1:
            steps.append(partial(on_best_candidate, *remaining.values()))
        run_concurrently(rows.sparkSession, *steps)
        num_stays, num_classes = train_df.agg(
            *map(F.count_distinct, ("encntr_id", "label"))
        ).first()
        reader = rows.sparkSession.read.schema(
            "label int, probability double, candidate int"
        )
        metrics_df = binary_metrics(reader.parquet(round_dir), ["candidate"]).dropna(
            subset="auc"
        )
        aucs = (
            dict(metrics_df.select("candidate", "auc").collect())
            if num_classes == 2
            else {}
        )
        ranking = sorted(
            remaining,
            key=lambda candidate_id: (-aucs.get(candidate_id, -1), candidate_id),
        )
        results += [
            RoundResult(
                round_nbr,
                rank,
                remaining[candidate_id],
                num_stays,
                aucs.get(candidate_id),
            )
            for rank, candidate_id in enumerate(ranking, 1)
        ]
        remaining = {
            key: remaining[key]
            for key in ranking[: math.ceil(len(ranking) / _REDUCTION_FACTOR)]
        }
    return results


def _run_missing_trials(
    fitting: DataFrame,
    validation: DataFrame,
    features: Sequence[str],
    candidates: Mapping[int, BoostedTrees],
    folder: str,
) -> None:
    spark = fitting.sparkSession
    output_paths = {
        candidate_id: f"{folder}/candidate={candidate_id}"
        for candidate_id in candidates
    }
    pending = {
        key: settings
        for key, settings in candidates.items()
        if not dataset_exists(spark, output_paths[key])
    }
    if not pending:
        return
    training = training_set(fitting, features)
    encoded_df = training.encoder.encode(validation)

    def fit_and_write_scores(path: BoostedPath) -> None:
        if training.has_both_labels:
            models = path.fit(training).model
            scores = {
                candidate_id: with_probability(model, encoded_df)
                for candidate_id, model in models.items()
            }
        else:
            scores = dict.fromkeys(
                path.candidates, fit_constant_model(training).score(encoded_df)
            )
        for candidate_id, scored_df in scores.items():
            tag_cols = [
                F.lit(value).alias(name)
                for name, value in asdict(pending[candidate_id]).items()
            ]
            store_parquet(
                scored_df.select(*tag_cols, "anchor_id", "label", "probability"),
                output_paths[candidate_id],
            )

    map_concurrently(spark, fit_and_write_scores, build_boosted_paths(pending))

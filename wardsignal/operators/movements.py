"""Patient moves between locations, services and levels of care."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsignal.config import Study
from wardsignal.functions.predicates import is_active
from wardsignal.functions.text import transition_label
from wardsignal.operators.joins import decode, filter_known_codes
from wardsignal.operators.ordered import with_next_values
from wardsignal.sources.records import Records
from wardsignal.sources.schemas import SCHEMAS

# A change in any of these attributes counts as a move.
MOVE_ATTRIBUTES = (
    "location",
    "med_service",
    "accommodation",
    "alt_lvl_care",
    "specialty_unit",
)

# Attributes that get a change flag.
FLAGGED_ATTRIBUTES = (
    *MOVE_ATTRIBUTES,
    *("loc_facility", "loc_building", "loc_nurse_unit", "loc_room", "loc_bed"),
)

# Attributes that get a next-value (lead) column.
TRACKED_ATTRIBUTES = (*FLAGGED_ATTRIBUTES, "service_category", "program_service")

_HISTORY_COLUMNS = SCHEMAS["encntr_loc_hist"].names
_SHARED_COLUMNS = [
    column for column in _HISTORY_COLUMNS if column in SCHEMAS["encounter"].names
]


def get_location_states(
    records: Records, study: Study, *, strict: bool = True
) -> DataFrame:
    """Return each stay's distinct active states, historical (``origin`` 'H') and current ('E').

    A null arrival time defaults to the stay's registration time. With ``strict``, a state is kept
    only if all of its codes exist in ``code_value``.
    """

    def get_valid_rows(table: str, key: str, columns: list[str]) -> DataFrame:
        active = records[table].filter(is_active(study.as_of_ms))
        code_columns = [column for column in columns if column.endswith("_cd")]
        return (
            filter_known_codes(active, key, records["code_value"], code_columns)
            if strict
            else active
        )

    history = (
        get_valid_rows("encntr_loc_hist", "encntr_loc_hist_id", _HISTORY_COLUMNS)
        .distinct()
        .join(records["encounter"].select("encntr_id", "reg_dt_tm"), "encntr_id")
        .withColumn("origin", F.lit("H"))
    )
    current = get_valid_rows("encounter", "encntr_id", _SHARED_COLUMNS).selectExpr(
        *_SHARED_COLUMNS, "reg_dt_tm", "'E' AS origin", "'NA' AS encntr_loc_hist_id"
    )
    states = history.unionByName(current, allowMissingColumns=True)
    with_arrival = states.withColumn(
        "arrive_dt_tm", F.coalesce("arrive_dt_tm", "reg_dt_tm")
    )
    return with_arrival.selectExpr("origin", *_HISTORY_COLUMNS)


def find_location_changes(states: DataFrame) -> DataFrame:
    """Return states followed by a move, with ``next_<x>_cd`` and 0/1 ``<x>_cd_chg`` per attribute.

    Historical states are ordered by arrival time, then by id, and the current state sorts last.
    A null on either side does not count as a change.
    """
    with_sort_keys = states.selectExpr(
        "*", "origin = 'E' AS _current", "arrive_dt_tm IS NULL AS _untimed"
    )
    with_next_state = with_next_values(
        with_sort_keys,
        ["encntr_id"],
        ["_current", "_untimed", "arrive_dt_tm", "encntr_loc_hist_id"],
        [f"{attribute}_cd" for attribute in TRACKED_ATTRIBUTES],
    )
    change_flags = [
        f"if({a}_cd <> next_{a}_cd, 1, 0) AS {a}_cd_chg" for a in FLAGGED_ATTRIBUTES
    ]
    return (
        with_next_state.drop("_current", "_untimed")
        .selectExpr("*", *change_flags)
        .filter(" OR ".join(f"{attribute}_cd_chg = 1" for attribute in MOVE_ATTRIBUTES))
    )


def count_transitions(changes: DataFrame, code_value: DataFrame) -> DataFrame:
    """Count moves per attribute and pair of display names, merging codes that share a name."""
    stack_args = ", ".join(f"'{a}', {a}_cd, next_{a}_cd" for a in MOVE_ATTRIBUTES)
    counts_by_code = (
        changes.selectExpr(
            f"stack({len(MOVE_ATTRIBUTES)}, {stack_args}) AS (attribute, from_cd, to_cd)"
        )
        .groupBy("attribute", "from_cd", "to_cd")
        .count()
    )
    return (
        decode(
            counts_by_code,
            code_value,
            {"from_cd": "from_name", "to_cd": "to_name"},
            "display",
        )
        .filter("from_name <> to_name")
        .groupBy(
            "attribute", transition_label("from_name", "to_name").alias("display_pair")
        )
        .agg(F.sum("count").alias("moves"))
    )

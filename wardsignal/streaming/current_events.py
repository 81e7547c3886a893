"""The latest version of every chart event."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardsignal.config import DEFAULT_STUDY, Study
from wardsignal.functions.predicates import is_valid_event
from wardsignal.functions.values import null_as_false
from wardsignal.sources.keyed_table import KeyedTable
from wardsignal.streaming.feed import StreamingTable, start_batches

_VERSION_ORDER_COLUMNS = ("valid_from_dt_tm", "valid_until_dt_tm", "clinical_event_id")
_PASSTHROUGH_COLUMNS = (
    "event_id",
    "clinical_event_id",
    "encntr_id",
    "event_cd",
    "event_end_dt_tm",
    "result_val",
    "valid_from_dt_tm",
)


def maintain_current_events(
    chart_stream: DataFrame,
    output: str,
    *,
    every: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> StreamingTable:
    """Maintain the most recently entered version of each event, regardless of arrival order.

    Retracted events remain in the table with ``is_valid`` set to false. Version order is derived
    from the rows themselves, which avoids streaming state that would be as large as the table.
    """
    table = KeyedTable(
        chart_stream.sparkSession,
        f"{output}/table",
        ["event_id"],
        precedence=_VERSION_ORDER_COLUMNS,
    )
    versions_stream = chart_stream.filter("event_id IS NOT NULL").select(
        *_PASSTHROUGH_COLUMNS,
        "valid_until_dt_tm",
        null_as_false(is_valid_event(study)).alias("is_valid"),
    )
    query = start_batches(versions_stream, output, table.merge, every, staged=False)
    return StreamingTable(query, table, [*_PASSTHROUGH_COLUMNS, "is_valid"])

"""The cost of streaming window vitals scales with the windows a batch affects, not with history."""

from tests.comparing import assert_same_rows
from tests.hospital import PULSE, write_rows
from wardsignal import open_records
from wardsignal.streaming.feed import read_chart_stream
from wardsignal.streaming.window_vitals import maintain_window_vitals


def test_stream_is_stateless_and_rewrites_only_affected_windows(
    spark, hospital, tmp_path
):
    hospital.stay("1", None)
    first_event, second_event, late_event = (
        hospital.event("1", PULSE, *row) for row in [(5, 80), (13, 50), (2, 60)]
    )
    records = open_records(spark, hospital.write())
    landing_dir = tmp_path / "landing"
    for batch_id, rows in enumerate(
        [[], [first_event, second_event], [first_event, late_event]]
    ):
        write_rows("clinical_event", rows, landing_dir / f"{batch_id}.parquet")
        events_df = read_chart_stream(spark, str(landing_dir))
        live_vitals = maintain_window_vitals(
            events_df, records, str(tmp_path / "output")
        )
        live_vitals.query.awaitTermination()
        assert live_vitals.query.lastProgress["stateOperators"] == []
    updated_row = ("1", 1, "pulse", 2, 70.0, 80.0)
    assert_same_rows(
        live_vitals.rows().collect(), [updated_row, ("1", 2, "pulse", 1, 50.0, 50.0)]
    )
    assert live_vitals.table.merged_rows(since=2).collect() == [updated_row]

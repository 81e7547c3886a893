"""Run corpus pipeline stages sequentially, with resumable checkpoints and low disk usage."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from wardsignal.llm.tables import freeing_shuffles
from wardsignal.sources import files
from wardsignal.sources.sinks import read_dataset, store_parquet
from wardsignal.sources.workspace import scratch_scope

_STAGE_TABLE_PATTERN = re.compile(r"stage-([0-9]+)-")


def run_stages(
    df: DataFrame,
    stages: Sequence[tuple[str, Callable[[DataFrame], DataFrame]]],
    checkpoint_dir: str,
) -> DataFrame:
    """Apply the named stages to ``df`` and return the final table, stored in ``checkpoint_dir``.

    Each checkpoint becomes visible only once complete, and the previous one is then deleted, so a
    run keeps at most two. If an interrupted run left a checkpoint, execution resumes after that
    stage. That checkpoint belongs to the earlier run and is not deleted.
    """
    spark = df.sparkSession
    run_id = uuid.uuid4().hex[:12]
    previous_path = None
    matches = filter(
        None, map(_STAGE_TABLE_PATTERN.match, files.list_dir(spark, checkpoint_dir))
    )
    num_completed, latest_checkpoint = max(
        ((int(match[1]), match.string) for match in matches), default=(0, None)
    )
    if num_completed:
        df = read_dataset(spark, f"{checkpoint_dir}/{latest_checkpoint}")
    for stage_number, (name, transform) in enumerate(
        stages[num_completed:], num_completed + 1
    ):
        path = f"{checkpoint_dir}/stage-{stage_number}-{name}-{run_id}"
        with scratch_scope(spark), freeing_shuffles(spark):
            df = store_parquet(transform(df), path)
        if previous_path:
            fs, hadoop_path = files.get_filesystem_and_path(spark, previous_path)
            fs.delete(hadoop_path, True)
        previous_path = path
    return df

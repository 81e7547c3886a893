"""Atomic output writes and output directories for resumable jobs.

An output is written to a hidden staging directory and then renamed into place, so a failed run
leaves the previous output intact. The replaced version is not deleted. It is archived under
``_replaced/<name>/<time>`` next to the output, where readers of the output do not see it.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

from wardsignal.sources import files

_METADATA_FILE = "_about.json"
_BACKUP_DIR = "outgoing"

# Treat partition segments as part of the table name to keep staging directories outside the table.
_PARENT_AND_NAME_PATTERN = re.compile(r"(.*?)/([^/]+(?:/\w+=[^/]*)*)")


@contextmanager
def replacing(spark: SparkSession, path: str, about: Any = None) -> Iterator[str]:
    """Yield a staging path whose contents replace ``path`` if the block succeeds.

    ``about`` is stored as metadata for ``read_metadata``. Concurrent writers to the same output
    are not supported.
    """
    parent, name = _split_path(spark, path)
    staging_dir = f"{parent}/.draft-{uuid.uuid4().hex}"
    try:
        yield f"{staging_dir}/output"
        if about is not None:
            files.create_json_atomic(
                spark, f"{staging_dir}/output/{_METADATA_FILE}", about
            )
        _commit_output(spark, f"{staging_dir}/output", parent, name)
    finally:
        fs, hadoop_path = files.get_filesystem_and_path(spark, staging_dir)
        fs.delete(hadoop_path, True)


def resolve_read_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or its backup if a run was killed between the two commit renames."""
    if files.exists(spark, path):
        return path
    backup_path = f"{_get_history_path(*_split_path(spark, path))}/{_BACKUP_DIR}"
    return backup_path if files.exists(spark, backup_path) else path


def read_metadata(spark: SparkSession, path: str) -> Any:
    """Return the metadata of the output at ``path``, or None if the output or metadata is missing."""
    metadata_path = f"{resolve_read_path(spark, path)}/{_METADATA_FILE}"
    return (
        files.read_json(spark, metadata_path)
        if files.exists(spark, metadata_path)
        else None
    )


def claim_output_dir(
    spark: SparkSession, output_dir: str, job_name: str, *job_args: object
) -> None:
    """Record the job's arguments in ``output_dir``, raising if they differ from a previous run's."""
    marker_path = f"{output_dir}/_{job_name}.json"
    if not files.exists(spark, marker_path):
        files.create_json_atomic(spark, marker_path, repr(job_args))
    elif files.read_json(spark, marker_path) != repr(job_args):
        raise ValueError(
            f"{output_dir} belongs to a run with another source or other settings"
        )


def _commit_output(
    spark: SparkSession, staging_path: str, parent: str, name: str
) -> None:
    path = f"{parent}/{name}"
    history_path = _get_history_path(parent, name)
    backup_path = f"{history_path}/{_BACKUP_DIR}"

    def archive_or_restore_backup() -> None:
        if files.exists(spark, backup_path):
            archive_path = f"{history_path}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
            files.rename(
                spark, backup_path, archive_path if files.exists(spark, path) else path
            )
            spark.catalog.refreshByPath(path)

    archive_or_restore_backup()
    if files.exists(spark, path):
        files.rename(spark, path, backup_path)
    try:
        files.rename(spark, staging_path, path)
    finally:
        archive_or_restore_backup()


def _split_path(spark: SparkSession, path: str) -> tuple[str, str]:
    return _PARENT_AND_NAME_PATTERN.fullmatch(files.qualify_path(spark, path)).groups()


def _get_history_path(parent: str, name: str) -> str:
    return f"{parent}/_replaced/{name}"

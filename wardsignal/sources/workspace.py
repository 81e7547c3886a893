"""The application's workspace on shared cluster storage, for staged tables and default outputs."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wardsignal.sources import files

_staged_in_scope: ContextVar[list[str] | None] = ContextVar(
    "staged_in_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it gets a temporary folder. After this call
    ``DataFrame.checkpoint`` and Spark ML have a checkpoint folder too.
    """
    sc = spark.sparkContext
    checkpoint_root = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if checkpoint_root is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_root or tempfile.mkdtemp(prefix="wardsignal-"))
    return f"{(checkpoint_root or sc.getCheckpointDir()).rstrip('/')}/wardsignal-{sc.applicationId}"


def resolve_output_dir(spark: SparkSession, output: str | None, job_name: str) -> str:
    """Return ``output`` if given, otherwise a unique output path for the job in the workspace."""
    if output:
        return str(output).rstrip("/")
    return f"{shared_folder(spark)}/outputs/{job_name}-{uuid.uuid4().hex[:12]}"


def get_cache_dir(spark: SparkSession, namespace: str, *key_parts: object) -> str:
    """Return the cache directory for ``key_parts``, reusable by later jobs in this application."""
    cache_key = hashlib.sha256(repr(key_parts).encode()).hexdigest()[:16]
    return f"{shared_folder(spark)}/{namespace}/{cache_key}"


def stage(rows: DataFrame, target_session: SparkSession | None = None) -> DataFrame:
    """Materialize ``rows`` as a scratch table in the workspace and read it back.

    The table survives executor loss, and its size statistics let Spark decide whether to broadcast
    it in a join. It is deleted when the application, or an enclosing ``scratch_scope``, exits.
    It is read in ``target_session``, which defaults to the session of ``rows``.
    """
    spark = target_session or rows.sparkSession
    path = f"{shared_folder(spark)}/scratch/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    fs, hadoop_path = files.get_filesystem_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    staged_paths = _staged_in_scope.get()
    if staged_paths is not None:
        staged_paths.append(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage, preserving partitioning and sort order."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables staged inside the block on exit, so they do not accumulate in a streaming job."""
    staged_paths: list[str] = []
    token = _staged_in_scope.set(staged_paths)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for path in staged_paths:
            fs, hadoop_path = files.get_filesystem_and_path(spark, path)
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)

"""Per-micro-batch output folders that make ``foreachBatch`` sinks idempotent.

A micro-batch writes its results to ``<root>/batch=<id>/attempt=<name>``,
where the attempt name sorts by time.  Structured Streaming replays an
uncommitted batch with the same input, so a replay writes a new attempt of
the same batch instead of deleting the earlier one, and readers take, per
batch, the newest attempt whose ``_SUCCESS`` marker is in place.  Outputs
that belong together (rows, rejects, file list of one ingestion batch) share
one attempt name.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stocksync.sources import fs

BATCH_PREFIX = "batch="
ATTEMPT_PREFIX = "attempt="
COMPLETE_MARKER = "_SUCCESS"


def new_attempt() -> str:
    """A fresh attempt name that sorts after every earlier one."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"


def batch_dir(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_PREFIX}{batch_id:012d}"


def write_batch(df: DataFrame, root: str, batch_id: int, attempt: str | None = None) -> str:
    """Write one attempt of one micro-batch's output; returns the attempt name."""
    attempt = attempt or new_attempt()
    # Rebalance: adaptive execution sizes the output partitions (and so the
    # files) to the advisory partition size, however many partitions the
    # plan had; a small batch writes a few files, a large one even files.
    df.hint("rebalance").write.mode("errorifexists").parquet(f"{batch_dir(root, batch_id)}/{ATTEMPT_PREFIX}{attempt}")
    return attempt


def complete_attempt(spark: SparkSession, root: str, batch_id: int) -> str | None:
    """The newest complete attempt of a batch, or None."""
    folder = batch_dir(root, batch_id)
    names = sorted((d for d in fs.list_dirs(spark, folder) if d.startswith(ATTEMPT_PREFIX)), reverse=True)
    for name in names:
        if fs.exists(spark, f"{folder}/{name}/{COMPLETE_MARKER}"):
            return name[len(ATTEMPT_PREFIX):]
    return None


def committed_batches(
    spark: SparkSession, root: str, before: int | None = None, after: int | None = None
) -> dict[int, str]:
    """Batch id -> newest complete attempt, for the batches under ``root``.

    ``before`` / ``after`` limit the ids looked at (exclusive bounds), so
    batches already folded elsewhere cost no per-batch listing.
    """
    out: dict[int, str] = {}
    for name in sorted(fs.list_dirs(spark, root)):
        if not name.startswith(BATCH_PREFIX):
            continue
        batch_id = int(name[len(BATCH_PREFIX):])
        if before is not None and batch_id >= before:
            continue
        if after is not None and batch_id <= after:
            continue
        attempt = complete_attempt(spark, root, batch_id)
        if attempt is not None:
            out[batch_id] = attempt
    return out


def read_batches(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    before: int | None = None,
    chosen: dict[int, str] | None = None,
) -> DataFrame:
    """Union of the chosen attempts (default: every batch's newest complete one); empty when none."""
    chosen = committed_batches(spark, root, before) if chosen is None else chosen
    if not chosen:
        return spark.createDataFrame([], schema)
    paths = [f"{batch_dir(root, b)}/{ATTEMPT_PREFIX}{a}" for b, a in sorted(chosen.items())]
    return spark.read.schema(schema).parquet(*paths)


def stream_table(spark: SparkSession, location: str, schema: T.StructType, max_files_per_trigger: int | None = None):
    """A streaming read of a Parquet table: a folder of files, or a single file.

    A single file is watched through its folder with a file-name filter, so
    files with that name arriving later are picked up too.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.is_dir(spark, location):
        return reader.parquet(location)
    parent, name = location.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)

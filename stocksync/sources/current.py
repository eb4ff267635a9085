"""Tables that jobs change: the given table first, then the newest version committed.

Jobs that share a ``warehouse`` folder see each other's changes.  A version is a
small file that lists the folders holding the table's rows, so adding rows writes
only them.  Versions are numbered, and the file of a number can be made only once:
of two jobs that started from the same version, the second to finish doesn't
replace what the first has changed, but builds on it anew.  Earlier versions stay.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stocksync.sources import fs
from stocksync.sources.snapshots import write_snapshot
from stocksync.sources.tables import read_table, table_path

# Last line of a version's file; without it the file is still being written.
_END = "complete"
INPUTS_SCHEMA = "source string, name string"


class Version(NamedTuple):
    number: int  # 0 is the table as given
    folders: list[str]


def versions(spark: SparkSession, root: str, name: str, warehouse: str) -> Iterator[Version]:
    """All complete versions, newest first; the last is the table as given.  Each is read when it is asked for."""
    home = f"{warehouse}/{name}/versions"
    for number in sorted((int(file) for file in fs.list_files(spark, home) if file.isdigit()), reverse=True):
        *folders, end = fs.read_text(spark, f"{home}/{number}").split("\n") or [""]
        if end == _END:
            yield Version(number, folders)
    yield Version(0, [table_path(root, name)])


def newest_version(spark: SparkSession, root: str, name: str, warehouse: str) -> Version:
    return next(versions(spark, root, name, warehouse))


def read_current(spark: SparkSession, root: str, name: str, warehouse: str | None = None) -> DataFrame:
    """Table ``name`` as the jobs on ``warehouse`` left it, or as given under ``root``."""
    given = read_table(spark, root, name)
    if warehouse is None:
        return given
    return spark.read.schema(given.schema).parquet(*newest_version(spark, root, name, warehouse).folders)


def change_current(
    spark: SparkSession,
    root: str,
    name: str,
    warehouse: str,
    change: Callable[[DataFrame, dt.datetime], DataFrame],
    append: bool = False,
    attempts: int = 10,
) -> DataFrame:
    """Commit a new version of ``name``: ``change`` of the newest one, or with ``append`` that one and ``change``'s rows.

    ``change`` gets the table and the time of this attempt.  If another job
    commits a version in the meantime, it is called again with that one.  Returns
    what ``change`` gave, read back; appended rows may have more columns than the table.
    """
    for _ in range(attempts):
        base, run_at = newest_version(spark, root, name, warehouse), dt.datetime.now(dt.timezone.utc)
        table = spark.read.schema(read_table(spark, root, name).schema).parquet(*base.folders)
        rows = change(table, run_at)
        if not append:
            rows = rows.select(*table.columns)
        written = write_snapshot(rows, f"{warehouse}/{name}", run_at, max_rows_per_file=None).path
        folders = [*base.folders, written] if append else [written]
        if fs.create_once(spark, f"{warehouse}/{name}/versions/{base.number + 1}", "\n".join([*folders, _END])):
            return spark.read.schema(rows.schema).parquet(written)
    raise RuntimeError(f"other jobs changed {name} during each of {attempts} attempts")


def record_inputs(inputs: DataFrame, warehouse: str, run_at: dt.datetime) -> None:
    """Note what a change of the stock history at ``run_at`` takes in (source, name); it counts once that is committed."""
    write_snapshot(inputs, f"{warehouse}/inputs", run_at)


def inputs_taken(spark: SparkSession, warehouse: str) -> DataFrame:
    """Workbooks and edit batches that are part of some committed version of the stock history."""
    runs = {folder.rpartition("/")[2] for version in versions(spark, "", "supplier_stock", warehouse) for folder in version.folders}
    taken = [f"{warehouse}/inputs/{run}" for run in fs.list_dirs(spark, f"{warehouse}/inputs") if run in runs]
    return spark.read.schema(INPUTS_SCHEMA).parquet(*taken) if taken else spark.createDataFrame([], INPUTS_SCHEMA)

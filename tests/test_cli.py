"""The command-line runner writes a job's result and refuses to overwrite."""

import tempfile

import pytest

from stocksync.__main__ import main, resolve
from tests.helpers import spark_rows, tables_dir


def test_runs_a_job_into_a_new_folder(spark):
    out = tempfile.mkdtemp(prefix="cli-") + "/updates"
    assert main(["stock.listing_updates", tables_dir("sf0.001"), out]) == 0
    from stocksync.jobs import stock

    assert spark_rows(spark.read.parquet(out)) == spark_rows(stock.listing_updates(spark, tables_dir("sf0.001")))
    with pytest.raises(Exception):
        main(["stock.listing_updates", tables_dir("sf0.001"), out])


def test_unknown_jobs_are_refused():
    for name in ("nope.listing_updates", "stock.nope", "stock", "stock._private"):
        with pytest.raises(SystemExit):
            resolve(name)

"""Run one job from the command line and write its result as Parquet.

    python -m stocksync stock.listing_updates /data/tables /data/out/listing_updates
    spark-submit --master yarn stocksync/__main__.py feeds.ingest_feeds /data/tables /data/out/new_rows

The job is ``<module>.<function>`` of :mod:`stocksync.jobs`; it reads the
tables under the given folder and its result is written to the output
folder, which must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from stocksync.session import build_session

MODULES = ("stock", "feeds", "loaders", "tables", "edits", "exports", "streams")


def resolve(name: str):
    """The job function for ``<module>.<function>``."""
    module, _, function = name.partition(".")
    if module not in MODULES or not function:
        raise SystemExit(f"unknown job {name!r}: expected <module>.<function> with module in {MODULES}")
    job = getattr(importlib.import_module(f"stocksync.jobs.{module}"), function, None)
    if job is None or function.startswith("_"):
        raise SystemExit(f"unknown job {name!r}")
    return job


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stocksync", description="Run a stocksync job and write its result.")
    parser.add_argument("job", help="<module>.<function>, e.g. stock.listing_updates")
    parser.add_argument("tables", help="folder holding <table>.parquet")
    parser.add_argument("output", help="new folder for the result (Parquet)")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = build_session(master=args.master, app_name=f"stocksync {args.job}")
    result = job(spark, args.tables)
    result.hint("rebalance").write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())

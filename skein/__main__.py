"""Run one job from the command line.

    python -m skein catalogue.genres_per_publisher /data/tables --show 50
    python -m skein text.word_frequencies /data/tables --output /data/out/freq

The job is ``<module>.<function>`` from ``skein.plans``; it receives the
session and the folder holding the input tables as ``<name>.parquet``.
Without ``--output`` the whole result is printed, untruncated, streamed to the
driver one partition at a time.
"""

from __future__ import annotations

import argparse
import importlib
import logging

from pyspark.sql import SparkSession

from skein.session import build_session


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job; a session passed in is used as is and left running."""
    parser = argparse.ArgumentParser(prog="python -m skein", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function under skein.plans, e.g. catalogue.genres_per_publisher")
    parser.add_argument("root", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--output", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--show", type=int, default=None, help="print at most this many rows")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from spark-submit")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.WARNING, format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("skein").setLevel(logging.INFO)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"skein.plans.{module_name}"), function_name)
    owned = spark is None
    if owned:
        spark = build_session(app_name=f"skein {args.job}", master=args.master)
    result = job(spark, args.root)
    if args.output:
        result.write.parquet(args.output)
    elif args.show is not None:
        result.show(args.show, truncate=False)
    else:
        print("\t".join(result.columns))
        for row in result.toLocalIterator():
            print("\t".join("" if v is None else str(v) for v in row))
    if owned:
        spark.stop()


if __name__ == "__main__":
    main()

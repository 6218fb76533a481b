"""Run one job over a data folder and write its result as Parquet.

    python -m draftwise champion_leaderboard /data/game /out/leaderboard
    python -m draftwise run_ingest_matches /data/game /tables/matches /out/quarantine
    python -m draftwise run_ingest_accounts /data/game /snapshots 2026-06-01

Jobs named ``run_`` write their own outputs and take the places for them, in
the order of the function's arguments. The session is taken from the launcher
(``getOrCreate``), so cluster settings such as ``spark.checkpoint.dir`` come
from spark-submit or spark-defaults.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from draftwise.jobs import available, outputs


def main(argv: list[str] | None = None) -> int:
    jobs = available()
    parser = argparse.ArgumentParser(prog="draftwise", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs), metavar="job", help=f"one of {', '.join(sorted(jobs))}")
    parser.add_argument("data_dir", help="folder holding the stored tables")
    parser.add_argument("outputs", nargs="+", help="new folder for the result, or what a run_ job takes")
    args = parser.parse_args(argv)
    job = jobs[args.job]
    wanted = outputs(job) or ["out_path"]
    if len(args.outputs) != len(wanted):
        parser.error(f"{args.job} takes {' '.join(wanted)} after the data folder")
    spark = SparkSession.builder.appName(f"draftwise-{args.job}").getOrCreate()
    if outputs(job):
        job(spark, args.data_dir, *args.outputs)
    else:
        job(spark, args.data_dir).write.mode("errorifexists").parquet(args.outputs[0])
    return 0


if __name__ == "__main__":
    sys.exit(main())

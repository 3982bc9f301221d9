"""Run one report or job by name over a data folder.

    python -m brasserie list
    python -m brasserie dish_popularity /data/restaurant --show 20
    python -m brasserie booking_intake_batch /data/restaurant --checkpoint-dir /shared/scratch

The session is taken from ``spark-submit`` or built locally. Jobs that write
need ``spark.checkpoint.dir`` pointing at a folder the whole cluster shares;
``--checkpoint-dir`` supplies one when the session names none.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from brasserie.plans import queries


def runnable() -> dict[str, object]:
    return {
        name: fn
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    jobs = runnable()
    parser = argparse.ArgumentParser(prog="brasserie", description=__doc__.splitlines()[0])
    parser.add_argument("name", help="report or job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding the tables as {name}.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this new path")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument(
        "--checkpoint-dir", help="shared scratch folder for writing jobs, used when the session names none"
    )
    args = parser.parse_args(argv)
    if args.name == "list":
        print("\n".join(sorted(jobs)))
        return 0
    if args.name not in jobs or not args.data_dir:
        parser.error(f"unknown name {args.name!r} or missing data_dir; try 'list'")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"brasserie-{args.name}").getOrCreate()
    named = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if args.checkpoint_dir and not named:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = jobs[args.name](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Run one named job from the command line and show or save its result.

    python -m classlake list
    python -m classlake run <job> <data_dir> [--show N] [--out PATH]

The session is created here with local defaults unless ``--master`` names a
cluster; ``spark.checkpoint.dir`` and ``spark.classlake.store.dir`` can be passed
with ``--conf key=value``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv=None) -> int:
    p = argparse.ArgumentParser(prog="classlake")
    sub = p.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    run.add_argument("--out", help="write the result as Parquet to this folder")
    run.add_argument("--master", default="local[*]")
    run.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    args = p.parse_args(argv)

    from classlake.plans.catalog import JOBS
    if args.cmd == "list":
        for name in sorted(JOBS):
            print(name)
        return 0
    b = SparkSession.builder.master(args.master).appName(f"classlake {args.job}") \
        .config("spark.ui.enabled", "false")
    for kv in args.conf:
        k, v = kv.split("=", 1)
        b = b.config(k, v)
    spark = b.getOrCreate()
    from classlake.session import configure
    configure(spark)
    df = JOBS[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("error").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())

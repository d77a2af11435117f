"""Run one job over a folder of input tables and write its result.

    python -m pricebook JOB DATA_DIR OUT [--format parquet]
    spark-submit --py-files pricebook.zip --conf spark.checkpoint.dir=<shared folder> \
        pricebook/__main__.py JOB DATA_DIR OUT

``python -m pricebook --list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import inspect

from pricebook import runs
from pricebook.sources import remove_intermediates


def jobs() -> dict:
    return {n: f for n, f in inspect.getmembers(runs, inspect.isfunction)
            if f.__module__ == runs.__name__ and not n.startswith("_")}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="pricebook", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--store", help="lasting folder for the tables that the job itself writes")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(jobs())))
        return
    if not (args.data_dir and args.out):
        parser.error("JOB, DATA_DIR and OUT are required")
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"pricebook-{args.job}").getOrCreate()
    result = jobs()[args.job](spark, args.data_dir, **({"out": args.store} if args.store else {}))
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).csv(args.out)
    else:
        writer.format(args.format).save(args.out)
    remove_intermediates(spark)


if __name__ == "__main__":
    main()

"""Command line for the batch jobs, meant for ``spark-submit``.

    spark-submit chunkwise/cli.py csv-chunks --raw RAW --out OUT --work WORK --weights 10,35,5,30,20
    spark-submit chunkwise/cli.py csv-file --file FILE --out OUT --work WORK --k 5 --seed 42
    spark-submit chunkwise/cli.py daily --raw RAW --work WORK --published PUB
    spark-submit chunkwise/cli.py users --rows 5000000 --seed 42 --out OUT
    spark-submit chunkwise/cli.py split-parquet --table T --order-by key --out OUT --work WORK
    spark-submit chunkwise/cli.py ingest --raw RAW --sink SINK --checkpoint CKPT

Every command prints the split's manifest (or the row count) and exits
non-zero on any error, so a scheduler sees failures. The session comes from
``spark-submit``; connector settings belong in its configuration.
"""

from __future__ import annotations

import argparse
import sys


def _weights(text: str) -> list[int]:
    return [int(w) for w in text.split(",") if w.strip()]


def _columns(spark, text: str | None, raw: str) -> list[str]:
    """Columns named on the command line, else every name in the files' headers."""
    if text:
        return [c.strip() for c in text.split(",")]
    from chunkwise.sources.landed import folder_columns

    return folder_columns(spark, raw)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="chunkwise")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("csv-chunks", help="landed CSV files to weighted Parquet chunks")
    p.add_argument("--raw", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--work", required=True)
    p.add_argument("--weights", type=_weights, help="chunk weights; drawn from the seed if not given")
    p.add_argument("--k", type=int, default=5)
    p.add_argument("--seed", type=int, default=42)
    p.add_argument("--columns")
    p.add_argument("--duplicates", choices=["first", "keep"], default="first")

    p = sub.add_parser("csv-file", help="one CSV file of any size to weighted Parquet chunks")
    p.add_argument("--file", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--work", required=True)
    p.add_argument("--weights", type=_weights, help="chunk weights; drawn from the seed if not given")
    p.add_argument("--k", type=int, default=5)
    p.add_argument("--seed", type=int, default=42)
    p.add_argument("--duplicates", choices=["first", "keep"], default="first")

    p = sub.add_parser("daily", help="stage, split and publish")
    p.add_argument("--raw", required=True)
    p.add_argument("--work", required=True)
    p.add_argument("--published", required=True)
    p.add_argument("--weights", type=_weights, help="chunk weights; drawn from the seed if not given")
    p.add_argument("--k", type=int, default=5)
    p.add_argument("--seed", type=int, default=42)
    p.add_argument("--columns")

    p = sub.add_parser("users", help="generate seeded synthetic users as Parquet")
    p.add_argument("--rows", type=int, default=5_000_000)
    p.add_argument("--seed", type=int, default=42)
    p.add_argument("--out", required=True)
    p.add_argument("--weights", type=_weights, help="write weighted datasets instead of one")

    p = sub.add_parser("split-parquet", help="split a Parquet table along key columns")
    p.add_argument("--table", required=True)
    p.add_argument("--order-by", required=True, help="comma-separated key columns")
    p.add_argument("--out", required=True)
    p.add_argument("--work", required=True)
    p.add_argument("--weights", type=_weights, default=[10, 35, 5, 30, 20])
    p.add_argument("--duplicates", choices=["first", "keep"], default="keep")

    p = sub.add_parser("ingest", help="ingest newly landed CSV files once")
    p.add_argument("--raw", required=True)
    p.add_argument("--sink", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--columns")
    p.add_argument("--max-files-per-trigger", type=int)

    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from chunkwise.functions import names

    spark = SparkSession.builder.appName(f"chunkwise-{args.command}").getOrCreate()
    if args.command == "csv-chunks":
        from chunkwise.plans.convert import csv_to_parquet_chunks

        result = csv_to_parquet_chunks(
            spark, args.raw, args.out, args.work, _columns(spark, args.columns, args.raw), args.weights,
            k=args.k, seed=args.seed, duplicates=args.duplicates,
        )
        result.manifest(spark, "chunk").show(len(result.plan), truncate=False)
    elif args.command == "csv-file":
        from chunkwise.plans.convert import split_csv_file

        result = split_csv_file(
            spark, args.file, args.out, args.work, args.weights, k=args.k, seed=args.seed, duplicates=args.duplicates
        )
        result.manifest(spark, "chunk").show(len(result.plan), truncate=False)
    elif args.command == "daily":
        from chunkwise.plans.pipeline import run_daily

        result = run_daily(
            spark, args.raw, args.work, args.published, _columns(spark, args.columns, args.raw), args.weights,
            k=args.k, seed=args.seed,
        )
        result.manifest(spark, "chunk").show(len(result.plan), truncate=False)
    elif args.command == "users":
        from chunkwise.plans.generate import generate_users, write_user_datasets
        from chunkwise.sources.parquet import overwrite_parquet

        if args.weights:
            print(write_user_datasets(spark, args.rows, args.weights, args.seed, args.out))
        else:
            overwrite_parquet(generate_users(spark, args.rows, args.seed), args.out)
    elif args.command == "split-parquet":
        from chunkwise.plans.split import split_table

        df = spark.read.parquet(args.table)
        order = [names.col(c.strip()).asc_nulls_first() for c in args.order_by.split(",")]
        result = split_table(df, args.weights, order, args.out, args.work, duplicates=args.duplicates)
        result.manifest(spark, "chunk").show(len(result.plan), truncate=False)
    elif args.command == "ingest":
        from chunkwise.streaming.ingest import ingest_available

        ingest_available(
            spark, args.raw, args.sink, args.checkpoint, _columns(spark, args.columns, args.raw),
            max_files_per_trigger=args.max_files_per_trigger,
        )
    return 0


if __name__ == "__main__":
    sys.exit(main())

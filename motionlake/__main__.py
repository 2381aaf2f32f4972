"""Command line for the lake's jobs (also usable with ``spark-submit``).

    python -m motionlake query continuous_task_counts --tables /data/raw --show 20
    python -m motionlake ingest --record-type Continuo --format kafka \
        --option kafka.bootstrap.servers=broker:9092 --option subscribe=continuous \
        --table s3a://lake/bronze_continuo --checkpoint s3a://lake/_ckpt/bronze_continuo
    python -m motionlake refine --bronze Continuo=s3a://lake/bronze_continuo \
        --bronze Ambulatorio=s3a://lake/bronze_ambulatorio --silver s3a://lake/silver
    python -m motionlake import-archive --root s3a://archive --lake s3a://lake/archive
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

QUERY_MODULES = ["analysis", "silver", "archive", "feeds", "streams"]


def named_queries() -> dict:
    """Every function ``(spark, tables_dir) -> DataFrame`` of the plans modules."""
    out = {}
    for name in QUERY_MODULES:
        mod = importlib.import_module(f"motionlake.plans.{name}")
        for fname, fn in vars(mod).items():
            if fname.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                out[fname] = fn
    return out


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="motionlake")
    p.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    sub = p.add_subparsers(dest="command", required=True)

    q = sub.add_parser("query", help="run a named query over a folder of raw tables")
    q.add_argument("name")
    q.add_argument("--tables", required=True)
    q.add_argument("--show", type=int, default=20)
    q.add_argument("--output", default=None, help="write the result as Parquet here instead of showing it")

    i = sub.add_parser("ingest", help="stream one feed into its bronze table")
    i.add_argument("--record-type", required=True, choices=["Ambulatorio", "Continuo"])
    i.add_argument("--format", default="parquet")
    i.add_argument("--source", default=None, help="path of a file feed")
    i.add_argument("--option", action="append", default=[], help="source option key=value")
    i.add_argument("--table", required=True)
    i.add_argument("--checkpoint", required=True)
    i.add_argument("--every", default=None, help="processing-time trigger such as '1 minute'; default: once")

    r = sub.add_parser("refine", help="refresh (or rebuild) the silver tables from bronze")
    r.add_argument("--bronze", action="append", required=True, help="RecordType=path")
    r.add_argument("--silver", required=True)
    r.add_argument("--rebuild", action="store_true")
    r.add_argument("--compact", action="store_true", help="fold committed refreshes into one generation afterwards")
    r.add_argument("--buckets", type=int, default=64)

    a = sub.add_parser("import-archive", help="import new CSV files of a sensor archive tree")
    a.add_argument("--root", required=True)
    a.add_argument("--lake", required=True)
    return p


def main(argv: list[str] | None = None, spark=None) -> int:
    args = _parser().parse_args(argv)
    if spark is None:
        from motionlake.session import build_session

        spark = build_session(args.master) if args.master else _default_session()
    if args.command == "query":
        df = named_queries()[args.name](spark, args.tables)
        if args.output:
            df.write.mode("errorifexists").parquet(args.output)
        else:
            df.show(args.show, truncate=False)
    elif args.command == "ingest":
        from motionlake.sources.feeds import stream_source
        from motionlake.streaming import ingest

        options = dict(o.split("=", 1) for o in args.option)
        messages = stream_source(spark, args.format, options, args.source)
        q = ingest.bronze_append(
            messages, args.record_type, args.table, args.checkpoint, available_now=args.every is None, processing_time=args.every
        )
        ingest.await_all([q])
    elif args.command == "refine":
        from motionlake.plans import refine
        from motionlake.streaming.bronze import read_bronze

        bronze = {}
        for item in args.bronze:
            record_type, path = item.split("=", 1)
            bronze[record_type] = read_bronze(spark, path, record_type)
        job = refine.rebuild_silver if args.rebuild else refine.refresh_silver
        counts = job(spark, bronze, args.silver, args.buckets)
        if args.compact:
            counts = refine.compact_silver(spark, args.silver, args.buckets)
        counts.show()
    elif args.command == "import-archive":
        from motionlake.plans.archive_import import import_archive
        from motionlake.sources.archive import scan_archive_tree

        report = import_archive(scan_archive_tree(spark, args.root), args.lake)
        report.groupBy("status").count().show()
    return 0


def _default_session():
    from pyspark.sql import SparkSession

    from motionlake.session import RECOMMENDED_CONF

    builder = SparkSession.builder.appName("motionlake")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


if __name__ == "__main__":
    sys.exit(main())

"""Command-line entry point for the batch, ingest and streaming jobs.

Run with ``python -m stationflow.cli ...`` or ``spark-submit stationflow/cli.py ...``:

    query NAME --tables DIR [--out PATH] [--show N]   run one job of ``stationflow.queries``
    publish --tables DIR (--results DIR | --jdbc-url URL [--jdbc-property K=V ...]) [--work DIR]
                                                      the batch job: publish every rollup table
    ingest-csv --archive DIR --store DIR --checkpoint DIR
                                                      take newly landed YEAR/STATION.csv files
    ingest-lines --landing DIR --store DIR --checkpoint DIR
                                                      take newly landed archive line records
    hourly-stream (--kafka SERVERS | --raw DIR --agg DIR) --checkpoint DIR [--mode complete|update]
                                                      the speed-layer statistics stream
    hourly-upsert (--kafka SERVERS | --agg DIR) --table DIR --checkpoint DIR
                                                      merge the aggregate topic into the hourly table

Streaming commands run until stopped unless ``--once`` is given, which
processes what is available and exits.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from stationflow import queries
from stationflow.schemas import HOURLY_TOPIC, RAW_TOPIC
from stationflow.session import build_session, use_utc


def _query_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(queries, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == queries.__name__)


def _topics(args):
    from stationflow.streaming.topics import KafkaTopic, ParquetTopic
    if args.kafka:
        return KafkaTopic(args.kafka, RAW_TOPIC), KafkaTopic(args.kafka, HOURLY_TOPIC)
    raw = ParquetTopic(args.raw, RAW_TOPIC) if getattr(args, "raw", None) else None
    agg = ParquetTopic(args.agg, HOURLY_TOPIC) if getattr(args, "agg", None) else None
    return raw, agg


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stationflow", description="Weather-station analytics jobs on Spark.")
    parser.add_argument("--master", default=None, help="Spark master (default: as configured)")
    sub = parser.add_subparsers(dest="command", required=True)

    q = sub.add_parser("query", help="run one job and show or write its result")
    q.add_argument("name", choices=_query_names())
    q.add_argument("--tables", required=True, help="folder of landed tables")
    q.add_argument("--out", help="write the result as Parquet here (replacing it)")
    q.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")

    p = sub.add_parser("publish", help="publish every rollup table")
    p.add_argument("--tables", required=True)
    target = p.add_mutually_exclusive_group(required=True)
    target.add_argument("--results", help="folder of published tables")
    target.add_argument("--jdbc-url", help="database to publish the tables to")
    p.add_argument("--jdbc-property", action="append", default=[], metavar="KEY=VALUE",
                   help="JDBC connection property (user, password, driver, ...); repeatable")
    p.add_argument("--work", help="folder for the daily partials (default: under --results; required with --jdbc-url)")

    c = sub.add_parser("ingest-csv", help="take newly landed archive CSV files into the year store")
    c.add_argument("--archive", required=True)
    c.add_argument("--store", required=True)
    c.add_argument("--checkpoint", required=True)
    c.add_argument("--once", action="store_true")

    l_ = sub.add_parser("ingest-lines", help="take newly landed archive line records into the year store")
    l_.add_argument("--landing", required=True)
    l_.add_argument("--store", required=True)
    l_.add_argument("--checkpoint", required=True)
    l_.add_argument("--once", action="store_true")

    h = sub.add_parser("hourly-stream", help="hourly statistics from the raw topic to the aggregate topic")
    h.add_argument("--kafka", help="bootstrap servers of the broker")
    h.add_argument("--raw", help="raw topic folder (without a broker)")
    h.add_argument("--agg", help="aggregate topic folder (without a broker)")
    h.add_argument("--checkpoint", required=True)
    h.add_argument("--mode", choices=["complete", "update"], default="complete")
    h.add_argument("--once", action="store_true")

    u = sub.add_parser("hourly-upsert", help="merge the aggregate topic into the stored hourly table")
    u.add_argument("--kafka")
    u.add_argument("--agg")
    u.add_argument("--table", required=True)
    u.add_argument("--checkpoint", required=True)
    u.add_argument("--once", action="store_true")
    return parser


def run(args, spark: SparkSession) -> None:
    use_utc(spark)
    if args.command == "query":
        df = getattr(queries, args.name)(spark, args.tables)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    elif args.command == "publish":
        from stationflow.plans.publish import publish_rollups
        from stationflow.sources.results import JdbcResults, ParquetResults
        from stationflow.sources.tables import read_observations
        if args.jdbc_url:
            if not args.work:
                raise SystemExit("--work is required with --jdbc-url")
            properties = dict(item.split("=", 1) for item in args.jdbc_property)
            target, work = JdbcResults(spark, args.jdbc_url, properties), args.work
        else:
            target = ParquetResults(spark, args.results)
            work = args.work or f"{args.results.rstrip('/')}/_daily_partials"
        publish_rollups(read_observations(spark, args.tables), target, work).show()
    elif args.command == "ingest-csv":
        from stationflow.sources.csv_archive import start_csv_ingest
        start_csv_ingest(spark, args.archive, args.store, args.checkpoint, available_now=args.once).awaitTermination()
    elif args.command == "ingest-lines":
        from stationflow.sources.store import start_archive_ingest
        start_archive_ingest(spark, args.landing, args.store, args.checkpoint,
                             available_now=args.once).awaitTermination()
    elif args.command == "hourly-stream":
        from stationflow.streaming.hourly import start_hourly_stream
        raw, agg = _topics(args)
        start_hourly_stream(spark, raw, agg, args.checkpoint, output_mode=args.mode,
                            available_now=args.once).awaitTermination()
    elif args.command == "hourly-upsert":
        from stationflow.streaming.upsert import start_hourly_upsert
        _, agg = _topics(args)
        start_hourly_upsert(spark, agg, args.table, args.checkpoint, available_now=args.once).awaitTermination()


def main(argv: list[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = build_session(master=args.master)
    run(args, spark)


if __name__ == "__main__":
    main(sys.argv[1:])

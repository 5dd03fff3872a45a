"""Command-line entry: ``python -m cardlake <command> ...``.

Commands:

* ``daily-run``: the daily batch run for one date; prints the combined check
  report and exits with status 1 when any quality-gate rule failed.
* ``consume``: the feed consumer (running statistics, alerts, quarantine).
* ``publish``: the feed producer over the transactions table.

``--once`` drains what is there and stops; without it the streams poll every
five seconds until stopped.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cardlake.plans import batch
from cardlake.schemas import TRANSACTIONS_SCHEMA, USERS_SCHEMA
from cardlake.session import RECOMMENDED_CONF
from cardlake.sources import database
from cardlake.sources.tables import read_transactions, read_users, stream_path
from cardlake.sources.topic import FileTopic, KafkaTopic
from cardlake.streaming import consumer, feed


def _session(app: str) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _topic(args: argparse.Namespace) -> KafkaTopic | FileTopic:
    if args.kafka:
        return KafkaTopic(bootstrap_servers=args.kafka)
    return FileTopic(path=args.events, glob=args.glob)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cardlake")
    sub = parser.add_subparsers(dest="command", required=True)

    daily = sub.add_parser("daily-run")
    daily.add_argument("--data-dir", help="folder with pay_users/pay_transactions.parquet")
    daily.add_argument("--jdbc-url", help="read the tables from the operational database instead")
    daily.add_argument("--users-table", default="users")
    daily.add_argument("--transactions-table", default="transactions")
    daily.add_argument("--read-partitions", type=int, default=8, help="time ranges per table read")
    daily.add_argument("--out", required=True, help="root folder for snapshots, layer, marts and report")
    daily.add_argument("--run-date", required=True, type=dt.date.fromisoformat)
    daily.add_argument("--as-of", type=dt.datetime.fromisoformat, help="clock for every stage; default run date 00:00")

    cons = sub.add_parser("consume")
    cons.add_argument("--events", help="folder of captured topic files")
    cons.add_argument("--glob", default=None)
    cons.add_argument("--kafka", help="bootstrap servers of the topic's cluster")
    cons.add_argument("--out", required=True)
    cons.add_argument("--once", action="store_true")

    pub = sub.add_parser("publish")
    pub.add_argument("--data-dir", required=True)
    pub.add_argument("--kafka", help="bootstrap servers; default writes topic files under --out")
    pub.add_argument("--out", required=True)
    pub.add_argument("--once", action="store_true")

    args = parser.parse_args(argv)
    spark = _session(f"cardlake-{args.command}")

    if args.command == "daily-run":
        as_of = args.as_of or dt.datetime.combine(args.run_date, dt.time())
        if args.jdbc_url:
            tx = database.read_table_split_by_time(
                spark, args.jdbc_url, args.transactions_table, num_partitions=args.read_partitions
            )
            users = database.read_table_split_by_time(
                spark, args.jdbc_url, args.users_table, num_partitions=args.read_partitions
            )
            tx = tx.select(*[F.col(f.name).cast(f.dataType) for f in TRANSACTIONS_SCHEMA.fields])
            users = users.select(*[F.col(f.name).cast(f.dataType) for f in USERS_SCHEMA.fields])
        elif args.data_dir:
            tx, users = read_transactions(spark, args.data_dir), read_users(spark, args.data_dir)
        else:
            parser.error("daily-run needs --data-dir or --jdbc-url")
        report = batch.daily_batch_run(spark, tx, users, args.out, args.run_date, as_of)
        rows = report.orderBy("check_name").collect()
        for r in rows:
            verdict = "ok" if r["passed"] else "FAILED"
            print(f"{r['check_name']:60s} {r['observed']:>14.2f} {r['threshold']:>8.2f} {verdict}")
        gate_failed = report.where(F.col("check_name").startswith("gate.") & ~F.col("passed")).count()
        return 1 if gate_failed else 0

    if args.command == "consume":
        paths = consumer.ConsumerPaths(args.out)
        queries = consumer.consume_transaction_stream(spark, _topic(args), paths, available_now=args.once)
        for q in queries:
            q.awaitTermination()
        return 0

    sink = KafkaTopic(bootstrap_servers=args.kafka) if args.kafka else FileTopic(path=f"{args.out}/topic")
    query = feed.publish_transaction_feed(
        spark, stream_path(args.data_dir, "pay_transactions"), lambda: read_users(spark, args.data_dir), sink,
        f"{args.out}/producer",
        available_now=args.once,
    )
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())

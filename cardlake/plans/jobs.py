"""One job function per report, each taking ``(spark, data_dir)``.

``data_dir`` is the folder holding ``pay_users.parquet``,
``pay_transactions.parquet`` and ``pay_events.parquet``. Each function reads the
tables it needs and returns a lazy DataFrame; nothing runs until the caller
acts on it. Parameters that a daily run fixes (the run date and the clock) have
module-level defaults matching the nightly run at midnight.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.operators import (
    accounts,
    analytics,
    clean,
    fraud_model,
    fraud_rules,
    marts,
    quality,
    reports,
    retention,
    segments,
    velocity,
)
from cardlake.plans import batch, dashboard
from cardlake.session import new_run_dir
from cardlake.sources import layers
from cardlake.sources.tables import (
    COMMITS_TABLE,
    RATES_TABLE,
    read_events,
    read_table,
    read_transactions,
    read_users,
    stream_path,
)
from cardlake.sources.topic import FileTopic
from cardlake.streaming import consumer, decode, feed, paged_publisher, scoring

RUN_DATE = dt.date(2026, 3, 3)
AS_OF = dt.datetime(2026, 3, 3, 0, 0, 0)
PROCESSED_AT = AS_OF


def _tx(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_transactions(spark, data_dir)


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_users(spark, data_dir)


def _stg(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.stg_transactions(_tx(spark, data_dir), _users(spark, data_dir))


def _stg_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows without user attributes, for aggregates that need none."""
    return clean.stg_core(_tx(spark, data_dir))


# Row-level layers -----------------------------------------------------------


def staging_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stg(spark, data_dir)


def dedup_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.dedup_transactions(_tx(spark, data_dir))


def enrich_with_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.enrich_with_users(_tx(spark, data_dir), _users(spark, data_dir))


def normalize_transaction_strings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.normalize_strings(_tx(spark, data_dir))


def recent_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.lookback_filter(_tx(spark, data_dir), AS_OF, 24, inclusive=False)


def transactions_with_known_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.transactions_with_known_users(_tx(spark, data_dir), _users(spark, data_dir))


def orphan_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.orphan_transactions(_tx(spark, data_dir), _users(spark, data_dir))


# Marts ----------------------------------------------------------------------


def daily_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.daily_summary(_stg_core(spark, data_dir))


def user_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.user_metrics(_stg_core(spark, data_dir), _users(spark, data_dir))


def user_top_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.user_top_category(_stg_core(spark, data_dir))


def high_value_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.high_value_users(_stg_core(spark, data_dir))


# Reports --------------------------------------------------------------------


def total_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.total_transactions(_tx(spark, data_dir))


def category_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_totals(_tx(spark, data_dir))


def fraud_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fraud_stats(_tx(spark, data_dir))


def hourly_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_volume(_tx(spark, data_dir), AS_OF, 24)


def hourly_category_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_category_summary(_tx(spark, data_dir))


def latest_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latest_transactions(_tx(spark, data_dir), _users(spark, data_dir), 10)


def top_spenders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_spenders(_tx(spark, data_dir), _users(spark, data_dir), 5)


# Quality --------------------------------------------------------------------


def duplicate_value_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_value_check(_tx(spark, data_dir), _users(spark, data_dir))


def not_null_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.not_null_check(_tx(spark, data_dir), _users(spark, data_dir))


def accepted_values_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.accepted_values_check(_tx(spark, data_dir), _stg_core(spark, data_dir))


def positive_amount_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_positive_amounts(_tx(spark, data_dir))


def orphan_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_orphans(_tx(spark, data_dir), _users(spark, data_dir))


def fraud_rate_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_fraud_rate(_tx(spark, data_dir), 10.0)


def freshness_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_freshness(_tx(spark, data_dir), AS_OF, 25)


def quality_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_gate(_tx(spark, data_dir), _users(spark, data_dir))


def column_test_suite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tx, users = _tx(spark, data_dir), _users(spark, data_dir)
    stg = clean.stg_core(tx)
    return quality.column_test_suite(tx, users, stg, marts.daily_summary(stg), marts.user_metrics(stg, users))


def silver_drop_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.silver_drop_report(_tx(spark, data_dir))


# Batch jobs that write layers --------------------------------------------------
# Each run writes under a fresh folder of the shared root named by
# ``spark.checkpoint.dir`` and returns DataFrames over what it wrote.


def bronze_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "bronze_snapshot")
    tables = {batch.USERS: _users(spark, data_dir), batch.TRANSACTIONS: _tx(spark, data_dir)}
    return layers.bronze_snapshot(spark, tables, f"{root}/bronze", RUN_DATE)


def _transform(spark: SparkSession, data_dir: str, job: str) -> batch.TransformResult:
    root = new_run_dir(spark, job)
    return batch.transform_run(
        spark,
        _tx(spark, data_dir),
        _users(spark, data_dir),
        f"{root}/bronze",
        f"{root}/silver",
        RUN_DATE,
        PROCESSED_AT,
    )


def transform_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _transform(spark, data_dir, "transform_run").profile


def layer_row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _transform(spark, data_dir, "layer_row_counts").layer_counts


def silver_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _transform(spark, data_dir, "silver_transactions").silver


def category_bucket_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _transform(spark, data_dir, "category_bucket_profile").profile


def marts_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "marts_refresh")
    tables = {batch.USERS: _users(spark, data_dir), batch.TRANSACTIONS: _tx(spark, data_dir)}
    layers.bronze_snapshot(spark, tables, f"{root}/bronze", RUN_DATE)
    tx, users = batch.read_snapshots(spark, f"{root}/bronze", RUN_DATE)
    return batch.marts_refresh(spark, tx, users, f"{root}/marts").relation_counts


def sql_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch.sql_views(spark, _tx(spark, data_dir), _users(spark, data_dir))


def daily_batch_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "daily_batch_run")
    return batch.daily_batch_run(
        spark, _tx(spark, data_dir), _users(spark, data_dir), root, RUN_DATE, AS_OF
    )


# The transaction feed, consumer side ------------------------------------------------
# Streaming jobs read ``pay_events.parquet`` of ``data_dir`` as a replay of the
# topic, drain it with an ``availableNow`` trigger and return what they wrote.


def _topic(data_dir: str) -> FileTopic:
    return FileTopic(path=stream_path(data_dir, "pay_events"))


def _consumer_paths(spark: SparkSession, job: str) -> consumer.ConsumerPaths:
    return consumer.ConsumerPaths(new_run_dir(spark, job))


def decode_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.decode_events(read_events(spark, data_dir))


def unparseable_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = _consumer_paths(spark, "unparseable_events")
    consumer.run_to_end(consumer.start_alerts_and_quarantine(spark, _topic(data_dir), paths))
    return consumer.read_quarantine(spark, paths)


def fraud_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = _consumer_paths(spark, "fraud_alerts")
    consumer.run_to_end(consumer.start_alerts_and_quarantine(spark, _topic(data_dir), paths))
    return consumer.read_alerts(spark, paths)


def running_category_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = _consumer_paths(spark, "running_category_stats")
    consumer.run_to_end(consumer.start_category_stats(spark, _topic(data_dir), paths))
    return consumer.order_stats(consumer.read_category_stats(spark, paths))


def running_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = _consumer_paths(spark, "running_totals")
    consumer.run_to_end(consumer.start_category_stats(spark, _topic(data_dir), paths))
    return consumer.running_totals(consumer.read_category_stats(spark, paths))


def running_category_stats_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = _consumer_paths(spark, "running_category_stats_dedup")
    consumer.run_to_end(consumer.start_first_deliveries(spark, _topic(data_dir), paths))
    return consumer.order_stats(consumer.read_deduplicated_stats(spark, paths))


def consume_transaction_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = _consumer_paths(spark, "consume_transaction_stream")
    for q in consumer.consume_transaction_stream(spark, _topic(data_dir), paths):
        consumer.run_to_end(q)
    return consumer.order_stats(consumer.read_category_stats(spark, paths))


def stream_hourly_category_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = _consumer_paths(spark, "stream_hourly_category_summary")
    consumer.run_to_end(consumer.start_hourly_summary(spark, _topic(data_dir), paths))
    return consumer.read_hourly_summary(spark, paths)


def periodic_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return consumer.periodic_snapshots(decode.decode_events(read_events(spark, data_dir), keep=("timestamp",)), every=50)


def live_summary_every_50_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = _consumer_paths(spark, "live_summary")
    consumer.run_to_end(consumer.start_live_summary(spark, _topic(data_dir), paths, every=50))
    return consumer.read_live_summary(spark, paths)


# The transaction feed, producer side ------------------------------------------------

# Position of an example stored cursor.
PAGE_POSITION = (dt.datetime(2026, 2, 15, 12, 0, 0), "")


def feed_cursor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_cursor(_tx(spark, data_dir))


def feed_extract_page_job(spark: SparkSession, data_dir: str) -> DataFrame:
    at, tid = PAGE_POSITION
    return feed.feed_extract_page(_tx(spark, data_dir), _users(spark, data_dir), at, tid, feed.PAGE_LIMIT)


def feed_drain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_drain(_tx(spark, data_dir), _users(spark, data_dir), feed.PAGE_LIMIT)


def encode_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.encode_events(feed.feed_candidates(_tx(spark, data_dir), _users(spark, data_dir)))


def publish_transaction_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "publish_transaction_feed")
    sink = FileTopic(path=f"{root}/topic")
    query = feed.publish_transaction_feed(
        spark, stream_path(data_dir, "pay_transactions"), lambda: _users(spark, data_dir), sink, f"{root}/producer"
    )
    consumer.run_to_end(query)
    return feed.read_published(spark, sink)


def resume_feed_publishing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log of a paged publisher that is stopped after two pages and started again."""
    root = new_run_dir(spark, "resume_feed_publishing")
    sink, log = FileTopic(path=f"{root}/topic"), f"{root}/log"
    for pages in (2, None):
        paged_publisher.publish_pages(spark, _tx(spark, data_dir), _users(spark, data_dir), sink, log, max_pages=pages)
    return paged_publisher.read_log(spark, log)


# Table rules ------------------------------------------------------------------------


def validate_users_constraints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "validate_users_constraints")
    tagged = quality.validate_users_constraints(_users(spark, data_dir))
    valid, quarantined = layers.write_with_quarantine(tagged, f"{root}/users")
    return valid.unionByName(quarantined)


def validate_transactions_constraints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "validate_transactions_constraints")
    tagged = quality.validate_transactions_constraints(_tx(spark, data_dir), _users(spark, data_dir))
    valid, quarantined = layers.write_with_quarantine(tagged, f"{root}/transactions")
    return valid.unionByName(quarantined)


# Analytics ---------------------------------------------------------------------------


def approx_daily_unique_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_daily_unique_users(_stg_core(spark, data_dir))


def approx_category_amount_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    # Amounts and categories need no user, so the cleaned layer's join is left out.
    cleaned = clean.normalize_strings(clean.positive_amounts(clean.dedup_transactions(_tx(spark, data_dir))))
    cleaned = cleaned.withColumn("category", F.nullif(F.col("category"), F.lit("")))
    return analytics.approx_category_amount_quantiles(cleaned)


def transaction_zscore_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.transaction_zscore_outliers(_stg_core(spark, data_dir))


def fraud_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "fraud_classifier")
    scores = fraud_model.score_held_out(_tx(spark, data_dir), _users(spark, data_dir), f"{root}/model")
    return scores.select("transaction_id", "fraud_score")


def score_feed_fraud_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A model trained on the table and saved, then applied to the feed as a stream."""
    root = new_run_dir(spark, "score_feed_fraud")
    fraud_model.train(_tx(spark, data_dir), _users(spark, data_dir), f"{root}/model")
    consumer.run_to_end(scoring.start_fraud_scores(spark, _topic(data_dir), f"{root}/model", f"{root}/scores"))
    return scoring.read_fraud_scores(spark, f"{root}/scores")


def merchant_fraud_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.merchant_fraud_rates(_stg_core(spark, data_dir))


def weekly_unique_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.weekly_unique_users(_stg_core(spark, data_dir))


def currency_normalized_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.currency_normalized_totals(_tx(spark, data_dir), read_table(spark, data_dir, RATES_TABLE))


def late_transactions_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_transactions_report(read_table(spark, data_dir, COMMITS_TABLE))


def user_daily_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.user_daily_spend(_stg_core(spark, data_dir))


def transaction_velocity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return velocity.transaction_velocity(_tx(spark, data_dir))


def user_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users' sets of active weeks are written first; cohorts and their sizes are read from them."""
    weeks, _ = layers.publish_table(retention.active_weeks(_stg_core(spark, data_dir)), new_run_dir(spark, "active_weeks"))
    return retention.user_retention(weeks)


def user_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-user mart is written first, as its measures are read several times."""
    metrics, _ = layers.publish_table(user_metrics_job(spark, data_dir), new_run_dir(spark, "user_segments"))
    return segments.user_segments(metrics)


def duplicate_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.duplicate_accounts(_users(spark, data_dir))


# From this day on, transactions test the alert rules instead of setting them.
RULES_TESTED_FROM = dt.datetime(2026, 2, 22)


def fraud_amount_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud_rules.fraud_amount_rules(_tx(spark, data_dir), RULES_TESTED_FROM)


def dashboard_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's relations, published here and read in a session of their own."""
    dashboard.publish_dashboard(_tx(spark, data_dir), _users(spark, data_dir), new_run_dir(spark, "dashboard"))
    return dashboard.dashboard_series(spark.newSession())

"""The dashboard: relations published for it, and the series that its panels show."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake.operators import clean, marts, reports
from cardlake.sources import layers
from cardlake.sources.relations import publish_relation

# What the dashboard's client runs; it knows the three names and nothing else.
PANELS_SQL = """
SELECT 'hourly_transactions' AS panel, hour AS time, category AS series, CAST(tx_count AS DOUBLE) AS value
FROM v_transaction_summary
UNION ALL
SELECT 'daily_fraud_rate', transaction_date, 'all', 100 * CAST(sum(fraud_count) AS DOUBLE) / sum(tx_count)
FROM daily_summary GROUP BY transaction_date
UNION ALL
SELECT 'high_value_users', NULL, country, CAST(count(*) AS DOUBLE)
FROM user_metrics WHERE is_high_value_user GROUP BY country
"""


def publish_dashboard(tx: DataFrame, users: DataFrame, root: str) -> None:
    """Publishes ``daily_summary``, ``user_metrics`` and ``v_transaction_summary``."""
    core = clean.stg_core(tx)
    relations = {
        "daily_summary": marts.daily_summary(core),
        "user_metrics": marts.user_metrics(core, users),
        "v_transaction_summary": reports.hourly_category_summary(tx),
    }
    layers.run_concurrently([lambda n=name, d=df: publish_relation(d, n, f"{root}/{n}") for name, df in relations.items()])


def dashboard_series(client: SparkSession) -> DataFrame:
    """One row per point of every panel: ``panel, time, series, value``.

    * ``hourly_transactions``: transactions per hour and category
    * ``daily_fraud_rate``: percentage of fraud per day, over all categories
    * ``high_value_users``: high-value users per country, without a time
    """
    return client.sql(PANELS_SQL)


DASHBOARD_SERIES_SQL = (
    f"WITH v_transaction_summary AS ({reports.HOURLY_CATEGORY_SUMMARY_SQL}), "
    f"daily_summary AS ({marts.DAILY_SUMMARY_SQL}), user_metrics AS ({marts.USER_METRICS_SQL}) {PANELS_SQL}"
)

"""Streams read a table the same whether it is one file or a folder of part files."""

import os

import pytest
from cardlake.plans import jobs

STREAMS = [
    jobs.unparseable_events_job,
    jobs.fraud_alerts_job,
    jobs.running_category_stats_job,
    jobs.running_totals_job,
    jobs.stream_hourly_category_summary_job,
    jobs.publish_transaction_feed_job,
]


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    """The smallest tables, each stored in three part files."""
    source, target = os.path.join(data_root, "sf0.001"), str(tmp_path_factory.mktemp("folders"))
    for name in ("pay_users", "pay_transactions", "pay_events"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{target}/{name}.parquet")
    return source, target


@pytest.mark.parametrize("job", STREAMS, ids=lambda j: j.__name__)
def test_same_rows_from_folder(spark, folders, job):
    one, many = (job(spark, folder) for folder in folders)
    assert one.count() > 0 or job is jobs.unparseable_events_job
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0

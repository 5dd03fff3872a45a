"""The physical plans stay on the JVM and keep pruning, pushdown and top-k."""


from cardlake.operators import clean, marts, reports
from cardlake.plans import jobs
from cardlake.sources.tables import read_transactions, read_users
from tests.plans import plan_text


def test_marts_have_no_python_and_push_filters(spark, sf0001):
    tx, users = read_transactions(spark, sf0001), read_users(spark, sf0001)
    stg = clean.stg_transactions(tx, users)
    for df in [marts.daily_summary(stg), marts.user_metrics(stg), reports.category_totals(tx)]:
        plan = plan_text(df)
        assert "Python" not in plan and "ArrowEval" not in plan
    assert "PushedFilters: [IsNotNull(amount), GreaterThan(amount,0.00)]" in plan_text(stg)


def test_daily_summary_shuffles_no_statistic_per_user(spark, sf0001):
    plan = plan_text(marts.daily_summary(clean.stg_core(read_transactions(spark, sf0001))), "simple")
    per_user = [line for line in plan.splitlines() if "Aggregate(keys=" in line and "user_id" in line.split("functions=")[0]]
    assert per_user and all("functions=[]" in line for line in per_user)


def test_staging_joins_users_before_it_adds_features(spark, sf0001):
    tx, users = read_transactions(spark, sf0001), read_users(spark, sf0001)
    plan = plan_text(clean.stg_transactions(tx, users), "simple")
    assert "amount_bucket" not in plan[plan.index("Join") :]


def test_lookback_reaches_scan_and_prunes_columns(spark, sf0001):
    plan = plan_text(jobs.hourly_volume_job(spark, sf0001))
    assert "GreaterThan(created_at" in plan
    assert "ReadSchema: struct<amount:decimal(12,2),created_at:timestamp_ntz>" in plan


def test_top_k_is_not_a_full_sort(spark, sf0001):
    for df in [jobs.latest_transactions_job(spark, sf0001), jobs.top_spenders_job(spark, sf0001)]:
        assert "TakeOrderedAndProject" in plan_text(df)


def test_top_spenders_aggregates_before_joining(spark, sf0001):
    plan = plan_text(jobs.top_spenders_job(spark, sf0001), "simple")
    join_at = plan.index("Join")
    assert "HashAggregate" in plan[join_at:]


def test_hours_do_not_depend_on_the_session_zone(spark, sf0001):
    from pyspark.sql import functions as F

    from cardlake.functions import truncate_ntz

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        tx = read_transactions(spark, sf0001)
        shifted = tx.select(truncate_ntz("hour", "created_at").alias("h")).where(F.minute("h") != 0).count()
        assert shifted == 0
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        a = reports.hourly_category_summary(tx).collect()
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        b = reports.hourly_category_summary(tx).collect()
        assert sorted(map(str, a)) == sorted(map(str, b))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_candidate_checks_never_shuffle_users(spark, sf0001):
    from pyspark.sql import functions as F

    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        # As if the users table were far too large to broadcast.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        tx, users = read_transactions(spark, sf0001), read_users(spark, sf0001)
        candidates = tx.orderBy(F.desc("created_at")).limit(40)
        known = F.broadcast(candidates.select("user_id")).join(users.select("user_id"), "user_id", "inner")
        plan = plan_text(known, "simple")
        assert "BroadcastHashJoin" in plan and "BuildLeft" in plan
        assert "SortMergeJoin" not in plan
        found, fetched = reports.known_among(candidates, users)
        assert fetched == 40 and 0 <= found <= 40
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)

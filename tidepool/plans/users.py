"""Jobs about what users do over days: who comes back, and who goes from looking to buying."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import use_utc
from tidepool.sources.tables import behavior_events, read_table


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    """For the users first seen on each UTC day, how many were active that many days later.

    A user's rows shrink to a set of days before the shuffle, so a busy user is
    as small as any other.
    """
    use_utc(spark)
    seen = read_table(spark, root, "behavior_log").where("user_id is not null and ts_ms is not null")
    users = seen.groupBy("user_id").agg(F.collect_set(F.to_date(F.timestamp_millis("ts_ms"))).alias("days"))
    active = users.select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("day"))
    counts = active.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_later")).agg(
        F.count(F.lit(1)).alias("active_users"))
    cohorts = users.groupBy(F.array_min("days").alias("cohort_day")).agg(F.count(F.lit(1)).alias("cohort_users"))
    return counts.join(cohorts, "cohort_day").select("cohort_day", "days_later", "cohort_users", "active_users")


def daily_purchase_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day, users who viewed, of them those who then filled a cart, and of them those who then bought.

    A user's first view, the first cart from then on and the last purchase of
    the day decide, so only cart events meet the views in a join.
    """
    use_utc(spark)

    def events(*kinds):
        return behavior_events(spark, root, kinds=kinds, need_user=True, dedupe=False).withColumn("day", F.to_date("ts"))

    ends = events("pv", "buy").groupBy("user_id", "day").agg(
        F.min(F.when(F.col("kind") == "pv", F.col("ts_ms"))).alias("view"),
        F.max(F.when(F.col("kind") == "buy", F.col("ts_ms"))).alias("buy")).where("view is not null")
    carts = events("cart").select("user_id", "day", F.col("ts_ms").alias("cart"))
    steps = ends.join(carts, ["user_id", "day"], "left").groupBy("user_id", "day").agg(
        F.min(F.when(F.col("cart") >= F.col("view"), F.col("cart"))).alias("cart"), F.max("buy").alias("buy"))
    return steps.groupBy("day").agg(F.count(F.lit(1)).alias("view_users"), F.count("cart").alias("cart_users"),
                                    F.count_if(F.col("buy") >= F.col("cart")).alias("buy_users"))


# Expected results over the same tables, in DuckDB SQL.
USER_RETENTION_SQL = """
WITH days AS (SELECT DISTINCT user_id, CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day
              FROM behavior_log WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL),
firsts AS (SELECT user_id, min(day) AS cohort_day FROM days GROUP BY user_id),
sizes AS (SELECT cohort_day, count(*) AS cohort_users FROM firsts GROUP BY cohort_day)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS days_later, cohort_users, count(*) AS active_users
FROM days JOIN firsts USING (user_id) JOIN sizes USING (cohort_day) GROUP BY ALL
"""

DAILY_PURCHASE_FUNNEL_SQL = r"""
WITH e AS (SELECT user_id, ts_ms, CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day,
                  lower(regexp_replace(behavior, '^\s+|\s+$', '', 'g')) AS kind
           FROM behavior_log WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL),
v AS (SELECT DISTINCT user_id, day FROM e WHERE kind = 'pv'),
c AS (SELECT DISTINCT a.user_id, a.day, a.ts_ms FROM e a JOIN e b USING (user_id, day)
      WHERE a.kind = 'cart' AND b.kind = 'pv' AND a.ts_ms >= b.ts_ms),
b AS (SELECT DISTINCT user_id, day FROM e JOIN c USING (user_id, day) WHERE kind = 'buy' AND e.ts_ms >= c.ts_ms)
SELECT day, count(*) AS view_users, count(*) FILTER ((user_id, day) IN (SELECT (user_id, day) FROM c)) AS cart_users,
       count(*) FILTER ((user_id, day) IN (SELECT (user_id, day) FROM b)) AS buy_users
FROM v GROUP BY day
"""

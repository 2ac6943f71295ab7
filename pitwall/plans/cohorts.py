"""How many users of each first-touch month come back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans.events import EVENTS_VARIANT_FIELDS_SQL, events_variant_fields
from pitwall.sources.landing import read_landing


def month_of(micros: str) -> Column:
    """First day of the UTC month that an epoch time in microseconds lies in."""
    return F.trunc(F.timestamp_micros(micros), "month")


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active users of each first-touch month in each calendar month, beside the size of the cohort.

    Events are reduced to one row per user and month before they meet the users.
    """
    touched = read_landing(spark, source_dir, "shop_users").groupBy("user_id").agg(F.min("user_first_touch_timestamp").alias("first"))
    cohorts = touched.where("first is not null").select("user_id", month_of("first").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    events = events_variant_fields(spark, source_dir).where("decoded_key is not null and event_timestamp is not null")
    active = events.select(F.col("decoded_key").alias("user_id"), month_of("event_timestamp").alias("active_month")).distinct()
    counts = cohorts.join(active, "user_id").groupBy("cohort_month", "active_month").agg(F.count(F.lit(1)).alias("active_users"))
    return counts.join(sizes, "cohort_month").select("cohort_month", "active_month", "cohort_users", "active_users")


COHORT_RETENTION_SQL = f"""
WITH users AS (SELECT user_id, date_trunc('month', make_timestamp(min(user_first_touch_timestamp)))::DATE AS cohort_month
               FROM shop_users GROUP BY user_id HAVING min(user_first_touch_timestamp) IS NOT NULL),
active AS (SELECT DISTINCT decoded_key AS user_id, date_trunc('month', make_timestamp(event_timestamp))::DATE AS active_month
           FROM ({EVENTS_VARIANT_FIELDS_SQL}) WHERE event_timestamp IS NOT NULL)
SELECT cohort_month, active_month, any_value(cohort_users) AS cohort_users, count(*) AS active_users
FROM users JOIN active USING (user_id) JOIN (SELECT cohort_month, count(*) AS cohort_users FROM users GROUP BY ALL) USING (cohort_month)
GROUP BY cohort_month, active_month
"""

"""Reports over the member tables: traffic, lesson and drink popularity, profiles and checks.

Flag counts are computed as one global or low-cardinality aggregate of ``count_if`` columns
(partial per map task, so no group is gathered in one task) and then turned into long rows.
Member-level reports use members whose id is non-NULL and unique.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableprep.operators.reshape import to_rows
from tableprep.plans.gym import (
    DAYS, DRINKS, LESSONS, build_dim_days, build_dim_lessons, build_member_data, build_member_wide,
    drink_flags, lesson_flags, load_gym, unique_members,
)


def weekday_traffic(dim_days: DataFrame) -> DataFrame:
    """Members per weekday (1 = Mon .. 7 = Sun) and their share of all rows."""
    counts = dim_days.agg(F.count(F.lit(1)).alias("__all"), *[F.count_if(F.col(d)).alias(d) for d in DAYS])
    rows = to_rows(counts, [(d, i + 1, F.col(d)) for i, d in enumerate(DAYS)],
                   ["day", "day_order", "members"], keep=["__all"])
    return rows.select("day", F.col("day_order").cast("int").alias("day_order"), "members",
                       F.when(F.col("__all") > 0, F.col("members") * 100.0 / F.col("__all")).alias("share_pct"))


def lesson_popularity(gym: DataFrame) -> DataFrame:
    """Rows favouring each lesson, by gender (NULL gender a group); zero counts omitted."""
    flags = gym.select("gender", *lesson_flags())
    counts = flags.groupBy("gender").agg(*[F.count_if(F.col(n)).alias(n) for n in LESSONS])
    rows = to_rows(counts, [(n, F.col(n)) for n in LESSONS], ["lesson", "members"], keep=["gender"])
    return rows.where(F.col("members") > 0).select("lesson", "gender", "members")


def drink_popularity(gym: DataFrame) -> DataFrame:
    """Rows favouring each drink, and how many of them hold a drink subscription."""
    flags = gym.select(F.coalesce(F.col("drink_abo"), F.lit(False)).alias("__abo"), *drink_flags())
    counts = flags.agg(*[F.count_if(F.col(n)).alias(f"m_{n}") for n in DRINKS],
                       *[F.count_if(F.col(n) & F.col("__abo")).alias(f"s_{n}") for n in DRINKS])
    return to_rows(counts, [(n, F.col(f"m_{n}"), F.col(f"s_{n}")) for n in DRINKS],
                   ["drink", "members", "subscribers"])


def hour_profile(member_data: DataFrame) -> DataFrame:
    """Rows per check-in hour bin and per check-out hour bin; NULL bins are not counted."""
    both = to_rows(member_data, [(F.col("avg_in_bin"), 1, 0), (F.col("avg_out_bin"), 0, 1)],
                   ["hour_bin", "is_in", "is_out"])
    return (both.where(F.col("hour_bin").isNotNull()).groupBy("hour_bin")
            .agg(F.sum("is_in").cast("bigint").alias("check_ins"), F.sum("is_out").cast("bigint").alias("check_outs")))


def lesson_pairs(dim_lessons: DataFrame) -> DataFrame:
    """Rows favouring both lessons of each unordered pair (names in binary order); zeros omitted."""
    pairs = list(combinations(sorted(LESSONS), 2))
    counts = dim_lessons.agg(*[F.count_if(F.col(a) & F.col(b)).alias(f"{a}__{b}") for a, b in pairs])
    rows = to_rows(counts, [(a, b, F.col(f"{a}__{b}")) for a, b in pairs], ["lesson_a", "lesson_b", "members"])
    return rows.where(F.col("members") > 0)


def visit_mismatch(dim_days: DataFrame) -> DataFrame:
    """Rows whose stated visits are NULL or differ from the number of listed days."""
    flagged = sum((F.col(d).cast("int") for d in DAYS), F.lit(0))
    return (dim_days.select("ID", "Visits", flagged.alias("flagged_days"))
            .where(F.col("Visits").isNull() | (F.col("Visits") != F.col("flagged_days"))))


def lessons_by_age_band(members: DataFrame) -> DataFrame:
    """Members of each age band favouring each lesson; zero counts omitted."""
    wide = build_member_wide(members)
    counts = wide.groupBy("age_bin").agg(*[F.count_if(F.col(n)).alias(n) for n in LESSONS])
    rows = to_rows(counts, [(n, F.col(n)) for n in LESSONS], ["lesson", "members"], keep=["age_bin"])
    return rows.where(F.col("members") > 0).select("age_bin", "lesson", "members")


def traffic_heatmap(members: DataFrame) -> DataFrame:
    """Members per weekday and check-in hour bin (flag true and bin equal); empty cells omitted."""
    wide = build_member_wide(members).where(F.col("avg_in_bin").isNotNull())
    counts = wide.groupBy("avg_in_bin").agg(*[F.count_if(F.col(d)).alias(d) for d in DAYS])
    rows = to_rows(counts, [(d, F.col(d)) for d in DAYS], ["day", "members"], keep=["avg_in_bin"])
    return rows.where(F.col("members") > 0).select("day", "avg_in_bin", "members")


def age_band_profile(members: DataFrame) -> DataFrame:
    """Members, mean visits, mean workout and sauna share per age band and subscription."""
    md = build_member_data(members)
    return md.groupBy("age_bin", "subscription_type").agg(
        F.count(F.lit(1)).alias("members"),
        F.avg("visits_per_week").alias("avg_visits"),
        F.avg("avg_workout_time").alias("avg_workout"),
        F.avg(F.col("uses_sauna").cast("double")).alias("sauna_share"),
    )


def trainer_load(members: DataFrame) -> DataFrame:
    """Personal-training members per trainer and their mean weekly visits."""
    md = build_member_data(members).where(F.col("personal_training"))
    return md.groupBy("trainer").agg(F.count(F.lit(1)).alias("members"),
                                     F.avg("visits_per_week").alias("avg_visits"))


def subscription_mix(members: DataFrame) -> DataFrame:
    """Members per gender and subscription type, with the share within the gender.

    The window runs over the aggregated (gender, type) rows, whose number is bounded by the
    distinct value pairs, not by the members.
    """
    counts = members.groupBy("gender", F.col("abonoment_type").alias("subscription_type")).agg(
        F.count(F.lit(1)).alias("members"))
    total = F.sum("members").over(Window.partitionBy("gender"))
    return counts.withColumn("share_pct", F.col("members") * 100.0 / total)


# --- jobs: (spark, source_dir) -> DataFrame ---------------------------------------------

def gym_weekday_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Foot traffic by weekday from dim_Days."""
    return weekday_traffic(build_dim_days(load_gym(spark, source_dir)))


def gym_lesson_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lesson popularity split by gender."""
    return lesson_popularity(load_gym(spark, source_dir))


def gym_drink_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drink popularity among all rows and among drink subscribers."""
    return drink_popularity(load_gym(spark, source_dir))


def gym_hour_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check-ins and check-outs per hour bin."""
    return hour_profile(build_member_data(load_gym(spark, source_dir)))


def gym_lesson_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Co-favoured lesson pairs."""
    return lesson_pairs(build_dim_lessons(load_gym(spark, source_dir)))


def gym_visit_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose stated weekly visits disagree with their listed days."""
    return visit_mismatch(build_dim_days(load_gym(spark, source_dir)))


def gym_lessons_by_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lesson popularity per age band over unique members."""
    return lessons_by_age_band(unique_members(load_gym(spark, source_dir)))


def gym_traffic_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekday by check-in hour heatmap over unique members."""
    return traffic_heatmap(unique_members(load_gym(spark, source_dir)))


def gym_age_band_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Member profile per age band and subscription over unique members."""
    return age_band_profile(unique_members(load_gym(spark, source_dir)))


def gym_trainer_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal-training load per trainer over unique members."""
    return trainer_load(unique_members(load_gym(spark, source_dir)))


def gym_subscription_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscription mix by gender over unique members."""
    return subscription_mix(unique_members(load_gym(spark, source_dir)))

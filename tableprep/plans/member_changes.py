"""Reports on the member change log: conflicting changes and the monthly membership balance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableprep.plans.gym import load_gym, unique_members
from tableprep.plans.members import load_changes
from tableprep.schemas import GYM_MEMBER_COLUMNS


def change_conflicts(changes: DataFrame) -> DataFrame:
    """Changes of one member at one instant that do not all say the same, and which of them won.

    Only instants with several changes are compared column by column; the others end at a count.
    """
    at = ["id", "changed_at"]
    compared = ["op", *GYM_MEMBER_COLUMNS]
    known = changes.where(F.col("id").isNotNull())
    instants = known.groupBy(*at).agg(F.count("*").alias("n"))
    newest = instants.groupBy("id").agg(F.max("changed_at").alias("__newest"))
    tied = known.join(instants.where("n > 1").select(*at), at, "left_semi")

    def differs(c: str) -> Column:
        return (F.min(c) != F.max(c)) | ((F.count(c) > 0) & (F.count(c) < F.count("*")))

    sets = tied.groupBy(*at).agg(
        F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in compared])).alias("differs_in"),
        F.max("change_id").alias("winner_change_id")).where(F.size("differs_in") > 0).join(newest, "id")
    outcome = (F.when(F.col("change_id") != F.col("winner_change_id"), "overruled")
               .when(F.col("changed_at") == F.col("__newest"), "applied").otherwise("outdated"))
    return tied.select("change_id", *at, "op").join(sets, at).select(
        "change_id", *at, "op", "differs_in", "winner_change_id", outcome.alias("outcome"))


def utc_month(c: str) -> Column:
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int")), "month")


def membership_flow(gym: DataFrame, changes: DataFrame) -> DataFrame:
    """Members per subscription type at the start and end of every month, and how they came and went.

    A member counts by the last record before each month's start, so a month's changes are first
    reduced to the last one per member; the window over a member then sees one row per month. A change
    at the very start of a month belongs to that month.
    """
    last = F.max(F.struct("changed_at", "change_id", F.struct((F.col("op") != "delete").alias("is_member"), "abonoment_type").alias("now")))
    monthly = changes.where(F.col("id").isNotNull()).groupBy("id", utc_month("changed_at").alias("month")).agg(last.alias("l")).select("id", "month", "l.now")
    initial = unique_members(gym).select("id", F.lit(None).cast("date").alias("month"), F.struct(F.lit(True).alias("is_member"), "abonoment_type").alias("now"))
    by_member = Window.partitionBy("id").orderBy(F.col("month").asc_nulls_first())
    steps = initial.unionByName(monthly).withColumn("before", F.lag("now").over(by_member))
    was, is_now = F.coalesce("before.is_member", F.lit(False)), F.col("now.is_member")
    switched = was & is_now & ~F.col("before.abonoment_type").eqNullSafe(F.col("now.abonoment_type"))
    count = {"joined": ~was & is_now, "switched_in": switched, "left_gym": was & ~is_now, "switched_out": switched}

    def side(column: str, mine: tuple) -> DataFrame:
        return steps.select("month", F.col(column).alias("subscription_type"),
                            *[(c if k in mine else F.lit(False)).cast("long").alias(k) for k, c in count.items()])

    moves = (side("now.abonoment_type", ("joined", "switched_in")).unionByName(side("before.abonoment_type", ("left_gym", "switched_out")))
             .where("joined + switched_in + left_gym + switched_out > 0")
             .groupBy("month", "subscription_type").agg(*[F.sum(k).alias(k) for k in count]))
    span = changes.where(F.col("id").isNotNull()).agg(F.min("changed_at").alias("a"), F.max("changed_at").alias("b"))
    months = span.select(F.sequence(utc_month("a"), utc_month("b"), F.expr("interval 1 month")).alias("m")).scalar()
    calendar = moves.select("subscription_type").distinct().select(F.explode(months).alias("month"), "subscription_type", *[F.lit(0).cast("long").alias(k) for k in count])
    dense = moves.unionByName(calendar).groupBy("month", "subscription_type").agg(*[F.sum(k).alias(k) for k in count])
    by_type = Window.partitionBy("subscription_type").orderBy(F.col("month").asc_nulls_first())
    net = F.col("joined") + F.col("switched_in") - F.col("left_gym") - F.col("switched_out")
    return (dense.withColumn("members_end", F.sum(net).over(by_type)).withColumn("members_start", F.col("members_end") - net)
            .where("month is not null and (members_start > 0 or members_end > 0)")
            .select("month", "subscription_type", "members_start", *count, "members_end"))


def gym_changes_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changes that hit one member at the same instant with different images, and how they were resolved."""
    return change_conflicts(load_changes(spark, source_dir))


def gym_membership_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly membership balance per subscription type."""
    return membership_flow(load_gym(spark, source_dir), load_changes(spark, source_dir))

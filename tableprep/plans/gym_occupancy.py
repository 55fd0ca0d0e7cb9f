"""How full the gym gets over the week, minute by minute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableprep.functions.timeofday import parse_time_of_day
from tableprep.plans.gym import DAYS, day_flags, load_gym, unique_members

DAY = 24 * 60
WEEK = 7 * DAY


def minute_of_day(c: str) -> Column:
    hour, minute = parse_time_of_day(c)
    return hour * 60 + minute


def occupancy(members: DataFrame) -> DataFrame:
    """Per day and hour: most members present in one minute, the first such minute, and all members' minutes.

    Stays become arrivals and departures, which are summed per minute of the week before anything
    else, so what follows has 10,080 rows however many members there are. A stay past midnight
    goes on the next day, and past Sunday on Monday.
    """
    times = members.select(minute_of_day("avg_time_check_in").alias("a"), minute_of_day("avg_time_check_out").alias("b"), *day_flags())
    stays = times.where("a is not null and b is not null and a != b").select(
        F.explode(F.array_compact(F.array(*[F.when(F.col(d), F.lit(i * DAY)) for i, d in enumerate(DAYS)]))).alias("day"),
        "a", F.when(F.col("b") < F.col("a"), F.col("b") + DAY).otherwise(F.col("b")).alias("b"))

    def move(at: Column, n: int) -> Column:
        return F.struct(at.cast("long").alias("id"), F.lit(n).cast("long").alias("n"))

    start, end = F.col("day") + F.col("a"), F.col("day") + F.col("b")
    moves = stays.select(F.inline(F.array_compact(F.array(
        move(start, 1), move(end % WEEK, -1), F.when(end >= WEEK, move(F.lit(0), 1))))))
    minutes = moves.unionByName(members.sparkSession.range(WEEK).withColumn("n", F.lit(0).cast("long"))).groupBy("id").agg(F.sum("n").alias("n"))
    present = minutes.select("id", F.sum("n").over(Window.orderBy("id")).alias("n"))
    hours = present.groupBy(F.floor(F.col("id") / 60).cast("int").alias("h")).agg(
        F.max("n").alias("peak_members"),
        F.min_by("id", F.struct(-F.col("n"), "id")).alias("first"), F.sum("n").alias("member_minutes"))
    clock = F.format_string("%02d:%02d", F.col("h") % 24, F.col("first") % 60)
    return hours.select(
        F.element_at(F.array(*map(F.lit, DAYS)), (F.floor(F.col("h") / 24) + 1).cast("int")).alias("day"),
        (F.col("h") % 24).alias("hour"), "peak_members", F.when(F.col("peak_members") > 0, clock).alias("peak_time"), "member_minutes")


def gym_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Occupancy of each hour of the week, from check-in and check-out times."""
    return occupancy(unique_members(load_gym(spark, source_dir)))

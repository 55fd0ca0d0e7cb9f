"""Apply the member change log as a stream, newest change winning whatever the arrival order.

The running state is, per member id, the max over (changed_at, change_id) of the changes seen so
far: an order-independent aggregate, so a change arriving after a newer one cannot win. Each
micro-batch's updated winners go to a ``BatchLog``; MemberData is the export's unique members
without a change plus the upserted winners, rebuilt from the log and written at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tableprep.plans.gym import build_member_data, load_gym, unique_members
from tableprep.schemas import GYM_CHANGES_SCHEMA, GYM_COLUMNS, GYM_MEMBER_COLUMNS, GYM_MEMBER_FIELDS
from tableprep.session import new_run_dir
from tableprep.sources.tables import table_path, write_version
from tableprep.streaming.io import BatchLog, read_stream, run_to_completion

LATEST_SCHEMA = StructType([StructField("id", LongType()), StructField("changed_at", TimestampType()),
                            StructField("change_id", LongType()), StructField("op", StringType())]
                           + list(GYM_MEMBER_FIELDS))


def winning_changes(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: the newest change per non-NULL id so far."""
    best = F.max(F.struct("changed_at", "change_id", F.struct("op", *GYM_MEMBER_COLUMNS).alias("p")))
    return (stream.where(F.col("id").isNotNull()).groupBy("id").agg(best.alias("b"))
            .select("id", "b.changed_at", "b.change_id", "b.p.op", *[f"b.p.{c}" for c in GYM_MEMBER_COLUMNS]))


def merge_winners(gym: DataFrame, winners: DataFrame) -> DataFrame:
    """MemberData from the export's unique members and the winning change per id."""
    unchanged = unique_members(gym).join(winners.select("id"), "id", "left_anti").select(*GYM_COLUMNS)
    upserted = winners.where(F.col("op") == "upsert").select(*GYM_COLUMNS)
    return build_member_data(unchanged.unionByName(upserted))


def gym_changes_stream_upsert(spark: SparkSession, source_dir: str, run_dir: str | None = None,
                              files_per_batch: int | None = None) -> DataFrame:
    """Stream the change log into MemberData; restarting from the checkpoint gives the same table."""
    run = new_run_dir(spark, "gym_changes_stream_upsert", run_dir)
    log = BatchLog(f"{run}/winning_changes")
    stream = read_stream(spark, table_path(source_dir, "gym_changes"), GYM_CHANGES_SCHEMA, files_per_batch)
    query = (winning_changes(stream).writeStream.outputMode("update")
             .foreachBatch(lambda batch, batch_id: log.write(batch, batch_id))
             .option("checkpointLocation", f"{run}/checkpoints/winning_changes")
             .trigger(availableNow=True).start())
    run_to_completion(query)
    winners = log.current(spark, LATEST_SCHEMA, ["id"])
    return write_version(merge_winners(load_gym(spark, source_dir), winners), f"{run}/MemberData")

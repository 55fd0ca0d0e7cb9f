"""Member change log: audit it, apply it to the member tables, and keep every version.

A change is an upsert (the full new member image) or a delete. The newest change per member
wins by (changed_at, change_id), whatever order the log arrives in; members without changes
keep their row from the export, restricted to ids that are non-NULL and unique there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.operators.sequence import latest_per_key, number_and_next, prior_running_max
from tableprep.plans.gym import (
    BUILDERS, MEMBER_DATA_COLUMNS, load_gym, member_expressions, unique_members,
)
from tableprep.schemas import GYM_CHANGES_SCHEMA, GYM_MEMBER_COLUMNS
from tableprep.session import new_run_dir
from tableprep.sources.buckets import BucketedTables
from tableprep.sources.tables import read_table


def load_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The member change log, read with its declared schema."""
    return read_table(spark, source_dir, "gym_changes", GYM_CHANGES_SCHEMA)


CHANGE_ORDER = ["changed_at", "change_id"]
VERSION_COLUMNS = ["id", *CHANGE_ORDER, "op", *GYM_MEMBER_COLUMNS]


def initial_versions(gym: DataFrame) -> DataFrame:
    """The export's members with a unique id, as versions older than every change."""
    return unique_members(gym).withColumns({
        "changed_at": F.lit(None).cast("timestamp"), "change_id": F.lit(None).cast("long"), "op": F.lit("initial")}).select(*VERSION_COLUMNS)


def newest_versions(versions: DataFrame) -> DataFrame:
    """Each member's newest version, deletes included: an older change that comes later can't undo them."""
    return latest_per_key(versions, ["id"], CHANGE_ORDER, ["op", *GYM_MEMBER_COLUMNS]).select(*VERSION_COLUMNS)


def change_audit(gym: DataFrame, changes: DataFrame) -> DataFrame:
    """Counts of changes with a NULL id, for unknown members, deletes of unknown members,
    late arrivals (earlier changed_at than some change with a smaller change_id) and ties
    (same id and changed_at as another change)."""
    known = gym.where(F.col("id").isNotNull()).select("id").distinct()
    unknown = changes.where(F.col("id").isNotNull()).join(known, "id", "left_anti")
    late = prior_running_max(changes.select("change_id", "changed_at"), "change_id", "changed_at", "__prior")
    tied = (changes.where(F.col("id").isNotNull()).groupBy("id", "changed_at")
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))
    parts = [
        changes.agg(F.count_if(F.col("id").isNull()).alias("v")).select(F.lit("null_id").alias("category"), "v"),
        unknown.agg(F.count(F.lit(1)).alias("v")).select(F.lit("new_member").alias("category"), "v"),
        unknown.agg(F.count_if(F.col("op") == "delete").alias("v")).select(F.lit("delete_unknown").alias("category"), "v"),
        late.agg(F.count_if(F.col("changed_at") < F.col("__prior")).alias("v")).select(F.lit("late").alias("category"), "v"),
        tied.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("v")).select(F.lit("tied").alias("category"), "v"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("category", F.col("v").cast("bigint").alias("n_changes"))


HISTORY_COLUMNS = ["ID", "version", "op", "valid_from", "valid_to"] + MEMBER_DATA_COLUMNS[1:]


def number_versions(versions: DataFrame) -> DataFrame:
    """Every version of each member in (changed_at, change_id) order, each valid until the next.

    Versions are numbered per (member, day of change) in parallel with a carry-in per day, so a
    member with a very long change log is not sorted in a single task.
    """
    numbered = number_and_next(versions.withColumnRenamed("changed_at", "valid_from"), ["id"], F.to_date("valid_from"), ["valid_from", "change_id"],
                               "valid_from", "version", "valid_to")
    present = F.col("op") != "delete"
    members = [F.when(present, expr).alias(name) for name, expr in member_expressions().items() if name != "ID"]
    return numbered.select(F.col("id").alias("ID"), F.col("version").cast("int").alias("version"), "op", "valid_from", "valid_to", *members)


# --- jobs: (spark, source_dir) -> DataFrame ---------------------------------------------

def gym_changes_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data-quality report on the member change log before merging."""
    return change_audit(load_gym(spark, source_dir), load_changes(spark, source_dir))


def known_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_changes(spark, source_dir).where(F.col("id").isNotNull())


def gym_member_upsert(spark: SparkSession, source_dir: str, run_dir: str | None = None) -> DataFrame:
    """Apply the change log to the member tables and return the merged MemberData.

    MemberData, dim_Days, dim_Lessons and dim_Drinks are kept in buckets of the member id. A run with the
    same ``run_dir`` applies the changes that are new in the log and writes only their members' buckets,
    in all four tables. Applying the same changes again leaves the tables unchanged.
    """
    tables = BucketedTables(spark, f"{new_run_dir(spark, 'gym_member_upsert', run_dir)}/members", "id")
    tables.merge(known_changes(spark, source_dir), "change_id", newest_versions,
                 {name: lambda state, build=build: build(state.where("op != 'delete'")) for name, build in BUILDERS.items()},
                 start=initial_versions(load_gym(spark, source_dir)))
    return tables.read("MemberData")


def member_history(spark: SparkSession, source_dir: str, run_dir: str | None = None) -> DataFrame:
    """Every version of each member with its validity period, kept as table ``member_history``.

    A run with the same ``run_dir`` adds the versions of new changes and closes open ones; members
    in other buckets of the id are not written again.
    """
    tables = BucketedTables(spark, f"{new_run_dir(spark, 'member_history', run_dir)}/members", "id")
    tables.merge(known_changes(spark, source_dir), "change_id", lambda versions: versions, {"member_history": number_versions},
                 start=initial_versions(load_gym(spark, source_dir)))
    return tables.read("member_history")

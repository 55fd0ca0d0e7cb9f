"""Load a further batch of members into the four member tables.

A batch row goes to each table on its own: it may be refused by one and added to another. Refused
rows are set aside with every reason that holds.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.operators.constraints import cast_to_declared, prune_to_keys
from tableprep.plans.gym import BUILDERS, TARGETS, load_gym, load_with_quarantine
from tableprep.plans.members import load_changes
from tableprep.session import new_run_dir
from tableprep.sources.tables import append_rows, read_written, stage_copy, write_table


def mark_known_ids(batch: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Add ``__copies`` (batch rows with the row's id) and ``__held_by`` (names of the tables that hold it).

    Ids are counted before they are joined, and rows without an id skip the join. The tables' rows are reduced to
    those whose id may be in the batch before anything is shuffled, so the work follows the batch and not the tables.
    """
    held = reduce(DataFrame.unionByName, [
        t.select(F.col("ID").alias("id"), F.lit(name).alias("name"), F.lit(0).alias("n")) for name, t in tables.items()])
    held = prune_to_keys(held, batch, ["id"])
    offered = batch.select("id", F.lit(None).cast("string").alias("name"), F.lit(1).alias("n"))
    known = (held.unionByName(offered).where(F.col("id").isNotNull()).groupBy("id")
             .agg(F.sum("n").alias("__copies"), F.collect_set("name").alias("__held_by"))
             .where((F.col("__copies") > 1) | ((F.col("__copies") > 0) & (F.size("__held_by") > 0))))
    return (batch.where(F.col("id").isNotNull()).join(known, "id", "left")
            .unionByName(batch.where(F.col("id").isNull()), allowMissingColumns=True))


def load_batch(batch: DataFrame, row_key: str, run: str) -> DataFrame:
    """Offer each raw member row of ``batch`` to the four tables in ``run`` and add what passes.

    Returns one row per table and batch row: table_name, ``row_key``, ID and the reasons for refusing
    it, none if it was added: null_id, repeated_id (on several rows of the batch), loaded_id (the table
    has it already), column_rule. Decisions are written before any row is added, so loading a batch
    again, also after a stop halfway, adds only what is still missing.
    """
    spark = batch.sparkSession
    folder = f"{run}/batches/{uuid.uuid4().hex[:12]}"
    tables = {spec.name: read_written(spark, f"{run}/{spec.name}") for spec in TARGETS}
    marked = write_table(mark_known_ids(batch, tables), f"{folder}/offered")
    decided = {}
    for spec in TARGETS:
        rows = cast_to_declared(BUILDERS[spec.name](marked, row_key, "__copies", "__held_by"), spec, row_key, "__copies", "__held_by")
        broken = reduce(lambda a, b: a | b, [r.broken() for r in spec.rules if r.column not in spec.key], F.lit(False))
        reasons = F.array_compact(F.array(
            F.when(F.col("ID").isNull(), "null_id"),
            F.when(F.col("__copies") > 1, "repeated_id"),
            F.when(F.array_contains("__held_by", spec.name), "loaded_id"),
            F.when(broken, "column_rule")))
        decided[spec.name] = write_table(rows.select(row_key, *spec.columns, reasons.alias("reasons")), f"{folder}/{spec.name}")
    for spec in TARGETS:
        append_rows(decided[spec.name].where(F.size("reasons") == 0).select(*spec.columns), f"{run}/{spec.name}")
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(name).alias("table_name"), row_key, "ID", "reasons") for name, rows in decided.items()])


def gym_new_members_load(spark: SparkSession, source_dir: str, run_dir: str | None = None) -> DataFrame:
    """Fill the four tables from the member export, then load the upserts of the change log as new members."""
    run = new_run_dir(spark, "gym_new_members_load", run_dir)
    load_with_quarantine(stage_copy(load_gym(spark, source_dir), f"{run}/gym_copy"), run)
    return load_batch(load_changes(spark, source_dir).where("op = 'upsert'").drop("op", "changed_at"), "change_id", run)

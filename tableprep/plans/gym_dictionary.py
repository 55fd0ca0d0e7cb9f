"""Data dictionary of the member tables: what each column may hold and how well it is filled."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.operators.constraints import cast_to_declared
from tableprep.plans.gym import BUILDERS, TARGETS, load_gym, unique_members
from tableprep.plans.layoffs_analytics import column_profile
from tableprep.session import new_run_dir
from tableprep.sources.declared import create_table, declaration, insert_rows
from tableprep.sources.tables import stage_copy, write_table

DICTIONARY = "position int, column_name string, data_type string, is_key boolean, required boolean, max_length int"


def describe_table(table: DataFrame, name: str) -> DataFrame:
    """One row per column of a declared table: its place, type and rules, and its rows, NULLs and distinct values."""
    spec = declaration(table)
    rules = {(r.column, r.rule): r.limit for r in spec.rules}
    columns = [(i, c, t, c in spec.key, (c, "not_null") in rules, *rules.get((c, "max_length"), (None,))) for i, (c, t) in enumerate(spec.columns.items(), 1)]
    declared = table.sparkSession.createDataFrame(columns, DICTIONARY)
    return declared.join(column_profile(table), "column_name").select(
        F.lit(name).alias("table_name"), "position", "column_name", "data_type", "is_key", "required", "max_length", "n_rows", "n_null", "n_distinct")


def load_declared_members(gym: DataFrame, run: str) -> dict[str, DataFrame]:
    """Create the four member tables empty in the folder ``run``, then insert the members that fit each one.

    Members whose id is NULL or repeated fit none; that is found out once for all tables.
    """
    spark = gym.sparkSession
    for spec in TARGETS:
        create_table(spark, f"{run}/{spec.name}", spec)
    members, tables = write_table(unique_members(gym), f"{run}/unique_members"), {}
    for spec in TARGETS:
        rows = cast_to_declared(BUILDERS[spec.name](members), spec)
        fitting = reduce(lambda df, rule: df.where(~rule.broken()), spec.rules, rows)
        tables[spec.name] = insert_rows(fitting, f"{run}/{spec.name}", "members")
    return tables


def gym_data_dictionary(spark: SparkSession, source_dir: str, run_dir: str | None = None) -> DataFrame:
    """Create, load and describe the four member tables."""
    run = new_run_dir(spark, "gym_data_dictionary", run_dir)
    tables = load_declared_members(stage_copy(load_gym(spark, source_dir), f"{run}/gym_copy"), run)
    return reduce(DataFrame.unionByName, [describe_table(table, name) for name, table in tables.items()])

"""Tables that exist, empty and typed, before anything is loaded, and that carry their own declaration.

The key and the column rules are stored as metadata of the columns, in the files of the table, so a later job
can check its rows against them without knowing where they were declared. Every load is a folder of its own and
counts once it is complete: a refused or stopped load leaves the table as it was, and a repeated one adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tableprep.operators.constraints import ColumnRule, TableSpec, count_load_violations, prune_to_keys
from tableprep.sources.tables import hadoop_path, write_table


class RefusedLoad(ValueError):
    """A load in which rows break the table's key or column rules."""


def declared_schema(spec: TableSpec) -> StructType:
    """The table's columns and types, with key and rules as metadata."""
    fields = []
    for field in StructType.fromDDL(", ".join(f"`{c}` {t}" for c, t in spec.columns.items())).fields:
        rules = {r.rule: list(r.limit) if r.limit else True for r in spec.rules if r.column == field.name}
        fields.append(StructField(field.name, field.dataType, True, {"key": field.name in spec.key} | rules))
    return StructType(fields)


def declaration(table: DataFrame, name: str = "") -> TableSpec:
    """The declaration that a table carries."""
    fields = table.schema.fields
    rules = [ColumnRule(f.name, rule, () if limit is True else tuple(limit)) for f in fields for rule, limit in f.metadata.items() if rule != "key"]
    return TableSpec(name, {f.name: f.dataType.simpleString() for f in fields}, [f.name for f in fields if f.metadata.get("key")], rules)


def _loads(spark: SparkSession, path: str) -> dict[str, str]:
    """The folder of each complete load, found in one call."""
    hpath, fs = hadoop_path(spark, f"{path.rstrip('/')}/load-*/attempt-*/_SUCCESS")
    found = sorted((str(s.getPath().getParent().toString()) for s in fs.globStatus(hpath) or []), reverse=True)
    return {folder.split("/")[-2].removeprefix("load-"): folder for folder in found}


def create_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Create the table ``path`` without rows; one that exists stays as it is. Returns the table."""
    if not _loads(spark, path):
        write_table(spark.createDataFrame([], declared_schema(spec)), f"{path}/load-created")
    return read_declared(spark, path)


def read_declared(spark: SparkSession, path: str) -> DataFrame:
    """All complete loads of a table made by ``create_table``."""
    loads = _loads(spark, path)
    if not loads:
        raise FileNotFoundError(f"no table at {path}")
    return spark.read.parquet(*loads.values())


def insert_rows(rows: DataFrame, path: str, load: str) -> DataFrame:
    """Add all of ``rows`` to an existing table or none, and return the table.

    Columns are matched by name and take the declared types. Raises ``RefusedLoad`` if a row breaks a column
    rule, if its key is NULL or repeated, or if the table has the key already. ``load`` names the load; one that
    the table has is not added again. ``rows`` are read twice, so pass a stored table where they cost much.
    """
    spark = rows.sparkSession
    table = read_declared(spark, path)
    if load in _loads(spark, path):
        return table
    spec = declaration(table)
    typed = rows.to(table.schema)
    broken = count_load_violations(typed, spec)
    held = 0
    if spec.key:
        held = prune_to_keys(table, typed, spec.key).select(*spec.key).join(typed.select(*spec.key), spec.key, "left_semi").count()
    if broken["key_rows"] or broken["rule_rows"] or held:
        raise RefusedLoad(f"{broken['key_rows']} rows break the key, {broken['rule_rows']} a column rule, {held} keys are in {path} already")
    write_table(typed, f"{path}/load-{load}")
    return read_declared(spark, path)

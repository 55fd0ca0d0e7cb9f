"""Table contracts: declared column rules and a primary key, checked before anything is written.

Parquet tables accept NULLs in NOT NULL columns and have no primary keys, so a load validates
its rows first. Column rules are counted in one aggregate pass; the key check is one partial
aggregate on the key. Row-level tagging (for quarantine) joins the set of repeated keys back,
which adaptive execution broadcasts when small and splits when one key is hot.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.operators.reshape import to_rows


@dataclass(frozen=True)
class ColumnRule:
    """One declared rule: ``not_null``, ``max_length`` (characters) or ``range`` (inclusive)."""

    column: str
    rule: str
    limit: tuple[int, ...] = ()

    def broken(self) -> Column:
        """True where a row breaks the rule; never NULL (a NULL value passes length and range)."""
        c = F.col(self.column)
        if self.rule == "not_null":
            return c.isNull()
        if self.rule == "max_length":
            return F.coalesce(F.char_length(c) > self.limit[0], F.lit(False))
        if self.rule == "range":
            lo, hi = self.limit
            return F.coalesce((c < lo) | (c > hi), F.lit(False))
        raise ValueError(f"unknown rule {self.rule}")


@dataclass(frozen=True)
class TableSpec:
    """A target table: its name, the types of its columns in order, primary key and column rules."""

    name: str
    columns: dict[str, str]
    key: list[str]
    rules: list[ColumnRule] = field(default_factory=list)


def not_null(*cols: str) -> list[ColumnRule]:
    return [ColumnRule(c, "not_null") for c in cols]


def max_length(n: int, *cols: str) -> list[ColumnRule]:
    return [ColumnRule(c, "max_length", (n,)) for c in cols]


def in_range(lo: int, hi: int, *cols: str) -> list[ColumnRule]:
    return [ColumnRule(c, "range", (lo, hi)) for c in cols]


def cast_to_declared(df: DataFrame, spec: TableSpec, *keep: str) -> DataFrame:
    """The table's columns in order and with their declared types, after any columns to ``keep``.

    In a session with ANSI mode on (the default), a value that does not fit its type fails the load.
    """
    return df.select(*keep, *[F.col(c).cast(t).alias(c) for c, t in spec.columns.items()])


def check_primary_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values that are NULL (any part) or held by more than one row, with their row count."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.where(any_null | (F.col("n_rows") > 1))


def prune_to_keys(df: DataFrame, batch: DataFrame, keys: list[str], slots: int = 1 << 20) -> DataFrame:
    """The rows of ``df`` whose key may be in ``batch``: all whose key is, and few others.

    Makes a small batch meet a large table without shuffling the table: keys are hashed to ``slots`` numbers, and
    those that the batch uses are broadcast, at most one long for each slot, whatever the size of the batch. Rows
    are dropped where they are read. An exact join on the keys, which must have equal types, follows.
    """
    slot = F.pmod(F.xxhash64(*keys), F.lit(slots)).alias("__slot")
    return df.withColumn("__slot", slot).join(F.broadcast(batch.select(slot).distinct()), "__slot", "left_semi").drop("__slot")


def check_columns(df: DataFrame, rules: list[ColumnRule]) -> DataFrame:
    """One row per rule: column_name, rule, n_rows breaking it (0 included). One pass."""
    counts = df.agg(*[F.count_if(r.broken()).alias(f"__r{i}") for i, r in enumerate(rules)])
    return to_rows(counts, [(r.column, r.rule, F.col(f"__r{i}")) for i, r in enumerate(rules)],
                   ["column_name", "rule", "n_rows"])


def count_load_violations(df: DataFrame, spec: TableSpec) -> dict[str, int]:
    """Action: rows offered, rows breaking the key and rows breaking a column rule.

    Two small aggregates whose one-row results come back to the driver, which decides
    whether the load may write.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in spec.key])
    key_rows = (df.groupBy(*spec.key).agg(F.count(F.lit(1)).alias("n"))
                .agg(F.sum(F.when(any_null | (F.col("n") > 1), F.col("n")).otherwise(0)).alias("k"))
                .first()["k"]) or 0
    broken = reduce(lambda a, b: a | b, [r.broken() for r in spec.rules], F.lit(False))
    row = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(broken).alias("r")).first()
    return {"rows_offered": int(row["n"]), "key_rows": int(key_rows), "rule_rows": int(row["r"])}


def tag_violations(df: DataFrame, spec: TableSpec, reason_col: str = "rule_broken") -> DataFrame:
    """Each row with the first rule it breaks (``null_key``, ``duplicate_key`` or
    ``<rule>:<column>``), NULL when it passes every rule."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in spec.key])
    repeated = (df.where(~any_null).groupBy(*spec.key).agg(F.count(F.lit(1)).alias("__n"))
                .where(F.col("__n") > 1).select(*spec.key, F.lit(True).alias("__dup")))
    tagged = df.join(repeated, spec.key, "left")
    reason = F.when(any_null, F.lit("null_key")).when(F.col("__dup").isNotNull(), F.lit("duplicate_key"))
    for r in spec.rules:
        reason = reason.when(r.broken(), F.lit(f"{r.rule}:{r.column}"))
    return tagged.withColumn(reason_col, reason).drop("__dup")

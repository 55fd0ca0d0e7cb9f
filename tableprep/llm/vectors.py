"""Near-duplicate vectors by sign hashing on random hyperplanes, verified by exact cosine.

Vectors whose signs agree on all hyperplanes of one table meet in a bucket of that table. Every pair
of a bucket is compared exactly, as blocks of a matrix product; a pair that meets in several tables
counts in the first one only. Equal vectors are one vector with a count, so copies cost nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.llm.pairs import block_pairs
from tableprep.operators.graph import connected_components
from tableprep.session import new_run_dir
from tableprep.sources.tables import write_table

TABLES = 20
PLANES = 10


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision, without overflow."""
    x = vectors / np.abs(vectors).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def signatures(vectors: np.ndarray, tables: int, planes: int) -> np.ndarray:
    """One integer per vector and table, made of its signs on that table's hyperplanes."""
    normals = np.random.default_rng(vectors.shape[1]).standard_normal((vectors.shape[1], tables * planes))
    signs = (vectors @ normals > 0).reshape(len(vectors), tables, planes)
    return signs @ (1 << np.arange(planes))


def local_links(vectors: np.ndarray, side: np.ndarray, sums: np.ndarray, copies: np.ndarray, table: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """(vectors that each row links with here for the first time, the first row of its component)."""
    n = len(vectors)
    linked = np.zeros((n, n), bool)
    for at in range(0, n, 256):
        linked[at:at + 256] = vectors[at:at + 256] @ vectors.T >= least
    np.fill_diagonal(linked, False)
    if side.any():
        linked &= side[:, None] != side[None, :]
    label = np.arange(n)
    if not linked.any():
        return np.zeros(n, np.int64), label
    new = linked.copy()
    for earlier in range(table):
        new &= sums[:, earlier][:, None] != sums[:, earlier][None, :]
    rows, cols = np.nonzero(linked)
    while True:
        lower = label.copy()
        np.minimum.at(lower, rows, label[cols])
        lower = lower[lower]
        if (lower == label).all():
            return new @ copies, label
        label = lower


def vector_duplicates(vectors: DataFrame, row_id: str = "vec_id", vector: str = "embedding", label: str = "label", least: float = 0.98,
                      tables: int = TABLES, planes: int = PLANES, run_dir: str | None = None) -> DataFrame:
    """One row per input row: its id, ``n_links`` (other rows within cosine ``least`` of it),
    ``component_id`` (the smallest id reachable over links) and ``kept`` (it is that one itself).

    Only vectors with the same non-null label and dimension are compared. Vectors that are null, zero
    or hold a null or non-finite component link with nothing. Repeated rows count as vectors of their
    own. A pair at the limit is missed with a chance of (1 - p**planes)**tables, where p = 1 - acos(least) / pi:
    below one in a million with the defaults at 0.98, and less for closer pairs.
    """
    spark = vectors.sparkSession
    run = new_run_dir(spark, "vector-duplicates", run_dir)
    x = F.transform(F.col(vector).cast("array<double>"), lambda v: v + F.lit(0.0))  # -0.0 becomes 0.0
    finite = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("x", lambda v: v != 0)
    comparable = F.coalesce(F.col("label").isNotNull() & finite, F.lit(False))
    rows = vectors.select(F.col(row_id).alias("row_id"), F.col(label).alias("label"), x.alias("x"))
    rows = rows.withColumn("same", F.when(comparable, F.sha2(F.to_json(F.struct("label", "x")), 256)))
    found = (rows.where(F.col("same").isNotNull()).groupBy("same").agg(F.count("*").alias("copies"), F.min("row_id").alias("first_id"),
                                                                     F.first("label").alias("label"), F.first("x").alias("x"))
             .withColumn("vertex", F.monotonically_increasing_id()))
    found = write_table(found, f"{run}/distinct")

    def sign(batches):
        for b in batches:
            lists = b.column("x")
            sizes = np.diff(lists.offsets.to_numpy())
            values, out = lists.flatten().to_numpy(), [None] * len(lists)
            starts = np.concatenate([[0], np.cumsum(sizes)])
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                v = unit(values[starts[at][:, None] + np.arange(size)])
                for i, unit_vector, s in zip(at, v, signatures(v, tables, planes).tolist()):
                    out[i] = {"v": unit_vector, "sums": s}
            yield pa.RecordBatch.from_arrays([b.column("vertex"), b.column("label").cast(pa.string()), b.column("copies"),
                                              pa.array([o["v"] for o in out], pa.list_(pa.float64())), pa.array([o["sums"] for o in out], pa.list_(pa.int32()))],
                                             ["vertex", "label", "copies", "v", "sums"])

    signed = found.select("vertex", "label", "copies", "x").mapInArrow(sign, "vertex long, label string, copies long, v array<double>, sums array<int>")
    signed = write_table(signed, f"{run}/signed")
    in_tables = signed.select("*", F.posexplode("sums").alias("table", "sum")).withColumn("bucket", F.concat_ws(":", "table", "sum", F.size("v"), "label")).drop("sum", "label")

    def compare(group: pa.Table) -> pa.Table:
        v = np.stack(group["v"].to_numpy())
        n, first = local_links(v, group["side"].to_numpy(), np.stack(group["sums"].to_numpy()), group["copies"].to_numpy(), group["table"][0].as_py(), least)
        vertex = group["vertex"].to_numpy()
        some = (n > 0) | (first != np.arange(len(v))) | np.isin(np.arange(len(v)), first[first != np.arange(len(v))])
        return pa.table({"vertex": vertex[some], "n": n[some], "first": vertex[first[some]]})

    links = write_table(block_pairs(in_tables, "bucket", "vertex").groupBy("bucket", "left", "right").applyInArrow(compare, "vertex long, n long, first long"), f"{run}/links")
    joined = connected_components(found.select("vertex"), links.select(F.col("vertex").alias("src"), F.col("first").alias("dst")))
    whole = found.select("same", "vertex", "copies", "first_id").join(joined, "vertex").join(links.groupBy("vertex").agg(F.sum("n").alias("n")), "vertex", "left")
    whole = write_table(whole, f"{run}/linked")
    smallest = whole.groupBy("component").agg(F.min("first_id").alias("component_id"))
    whole = whole.join(smallest, "component").select("same", "component_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    out = rows.select("row_id", "same").join(whole, "same", "left")
    component = F.coalesce("component_id", "row_id")
    return out.select(F.col("row_id").alias(row_id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                      F.col("row_id").eqNullSafe(component).alias("kept"))

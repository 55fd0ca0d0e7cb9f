"""Packing of token sequences: the length histogram solved by non-negative least squares.

Documents are cut at the window's length; what remains of each is shorter than a window. Shallow
combinations of such lengths that fill a window are enumerated, and non-negative least squares finds
how often to repeat each one to use up the histogram of lengths. The counts are rounded down; what
is left over is packed greedily, in bulk, from the same histogram. The plan has a bounded size, as
lengths count in steps; rows are matched to it by their number within their length.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tableprep.llm.numbering import number_within
from tableprep.llm.tokens import byte_level_tokens
from tableprep.llm.words import derive
from tableprep.session import new_run_dir
from tableprep.sources.tables import write_table

STEPS = 256
PIECE = "pieces array<struct<start: long, length: long, doc_tokens: long, piece_ids: binary>>"


def token_pieces(docs: DataFrame, vocabulary: str, window: int = 2048, end_id: int = 1, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per piece of at most ``window`` tokens, with ``start`` (tokens of its document before
    it), ``length``, ``doc_tokens`` and ``piece_ids`` (little-endian unsigned 32-bit integers).

    Each text's ids are followed by ``end_id``; a null or empty text is that id alone. Every id lies
    in exactly one piece. Columns in ``keep`` (all by default) repeat on each piece; a column with
    the name of a new one is replaced. ``vocabulary`` is a file that every executor can read.
    """
    piece = to_arrow_type(StructType.fromDDL(PIECE)["pieces"].dataType)

    def run(texts: pa.Array) -> list:
        ids, bounds = byte_level_tokens(vocabulary)(texts)
        ids = np.insert(ids, bounds[1:], end_id)
        bounds = bounds + np.arange(len(bounds))
        out = [[(s, min(window, b - a - s), b - a, ids[a + s:min(b, a + s + window)].tobytes()) for s in range(0, b - a, window)]
               for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        return [pa.array([[dict(zip(("start", "length", "doc_tokens", "piece_ids"), p)) for p in x] for x in out], piece)]

    added = ["start", "length", "doc_tokens", "piece_ids"]
    cut = derive(docs, text, run, PIECE, keep)
    return cut.select(*(c for c in cut.columns if c != "pieces" and c not in added), F.explode("pieces").alias("__piece")).select("*", "__piece.*").drop("__piece")


def combinations(steps: int) -> np.ndarray:
    """Sorted triples of lengths from 0 to ``steps`` that sum up to ``steps``; 0 stands for none."""
    a, b = np.meshgrid(np.arange(steps + 1), np.arange(steps + 1), indexing="ij")
    c = steps - a - b
    fits = (a >= b) & (b >= c) & (c >= 0)
    return np.stack([a[fits], b[fits], c[fits]], 1)


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, most: int = 2000) -> np.ndarray:
    """x >= 0 with the least |a x - b|, by the active-set method; ``most`` bounds its steps."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    small = 1e-9 * max(1.0, float(np.abs(b).max(initial=0)))
    for _ in range(most):
        gain = np.where(used, -np.inf, a.T @ (b - a @ x))
        best = int(np.argmax(gain))
        if gain[best] <= small:
            break
        used[best] = True
        while True:
            at = np.flatnonzero(used)
            z = np.linalg.lstsq(a[:, at], b, rcond=None)[0]
            if (z > small).all():
                x[:] = 0
                x[at] = z
                break
            down = z <= small
            step = np.min(x[at][down] / np.maximum(x[at][down] - z[down], 1e-300))
            x[at] += step * (z - x[at])
            used[at[down & (x[at] <= small)]] = False
            x[~used] = 0
            if not used.any():
                break
    return x


def pack_plan(histogram: dict[int, int], steps: int = STEPS) -> list[tuple[dict[int, int], int]]:
    """[(lengths in a sequence with their counts, repeats)] that use up the histogram exactly."""
    left = np.zeros(steps + 1, np.int64)
    for length, n in histogram.items():
        left[length] = n
    plan = [({steps: 1}, int(left[steps]))] if left[steps] else []
    left[steps] = 0
    if left.any():
        ways = combinations(steps)[1:] if steps > 1 else combinations(steps)
        ways = ways[(left[ways] + (ways == 0) > 0).all(1)]
        fill = np.zeros((steps + 1, len(ways)))
        np.add.at(fill, (ways, np.arange(len(ways))[:, None]), 1.0)
        fill[0] = 0
        for way, repeats in zip(ways, np.floor(non_negative_least_squares(fill, left.astype(float)) + 1e-6).astype(int) if len(ways) else []):
            uses = Counter(int(x) for x in way if x)
            repeats = min([int(repeats), *(int(left[k]) // n for k, n in uses.items())])
            if repeats > 0:
                plan.append((dict(uses), repeats))
                for k, n in uses.items():
                    left[k] -= n * repeats
    while left.any():  # each turn uses up one length at least
        uses, gap = {}, steps
        for k in np.flatnonzero(left)[::-1].tolist():
            if n := min(int(left[k]), gap // k):
                uses[k] = n
                gap -= n * k
        repeats = min(int(left[k]) // n for k, n in uses.items())
        plan.append((uses, repeats))
        for k, n in uses.items():
            left[k] -= n * repeats
    return plan


def pack_pieces(pieces: DataFrame, window: int = 2048, length: str = "length", steps: int = STEPS, run_dir: str | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (where in that sequence the piece begins, without gaps).

    ``length`` runs from 1 to ``window``. Equal rows are packed as often as they occur. The driver sees
    one count per step of length only, and all but the last join moves lengths, not tokens.
    """
    spark = pieces.sparkSession
    unit = F.ceil(F.col(length) * steps / window).cast("int")
    pieces = pieces.drop("sequence_id", "offset").withColumn("__piece", F.monotonically_increasing_id()).withColumn("__step", unit)
    pieces = write_table(pieces, f"{new_run_dir(spark, 'pack', run_dir)}/pieces")
    plan = pack_plan({r[0]: r[1] for r in pieces.groupBy("__step").count().collect()}, steps)
    used, first, slots = Counter(), 0, []
    for uses, repeats in plan:
        place = 0
        for k, n in uses.items():
            slots.append((k, used[k], used[k] + n * repeats, n, first, place))
            used[k] += n * repeats
            place += n
        first += repeats
    slots = F.broadcast(spark.createDataFrame(slots, "of int, from long, to long, each long, first long, place long"))
    numbered = number_within(pieces.select("__piece", "__step", F.col(length).alias("size")), "__step", ["__piece"], "n")
    nth = F.col("n") - F.col("from")
    placed = (numbered.join(slots, (F.col("__step") == F.col("of")) & (F.col("n") >= F.col("from")) & (F.col("n") < F.col("to")))
              .select("__piece", "size", (F.col("first") + F.floor(nth / F.col("each"))).alias("sequence_id"), (F.col("place") + nth % F.col("each")).alias("place")))
    before = F.sum("size").over(Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1))
    layout = placed.select("__piece", "sequence_id", F.coalesce(before, F.lit(0)).alias("offset"))
    return pieces.drop("__step").join(layout, "__piece").drop("__piece")


def sequences(packed: DataFrame, window: int = 2048, pad_id: int = 0) -> DataFrame:
    """One row per sequence: ``sequence_id``, ``n_tokens`` without padding, and ``token_ids`` of
    exactly ``window`` ids (little-endian unsigned 32-bit integers), padded with ``pad_id``."""
    pad = F.lit(bytearray(np.uint32(pad_id).tobytes() * window))
    ordered = F.array_sort(F.collect_list(F.struct("offset", "piece_ids")))
    joined = F.aggregate(ordered, F.lit(bytearray()), lambda ids, piece: F.concat(ids, piece.piece_ids))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), joined.alias("__ids")).select(
        "sequence_id", "n_tokens", F.substring(F.concat("__ids", pad), 1, 4 * window).alias("token_ids"))

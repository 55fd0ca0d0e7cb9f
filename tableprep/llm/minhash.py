"""Near-duplicate texts by ProbMinHash signatures, banding and exact verification.

A text is a set of shingles (runs of words) weighted by how often each occurs. Every shingle sends
out arrivals of a Poisson process whose rate is its weight; each arrival falls into one register of
the signature, which keeps the first. A text stops as soon as no later arrival can matter. Two
signatures agree in a register with a probability equal to the texts' probability Jaccard.

Texts that agree on a whole band of registers become candidates. They are compared exactly with the
smallest text of their bucket first; buckets that this leaves in several groups are then compared
pairwise in bounded blocks, so no link within a bucket is lost and no bucket is expanded into pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.llm.pairs import block_pairs
from tableprep.llm.words import binaries, derive, hashes, mix, words
from tableprep.operators.graph import connected_components
from tableprep.session import new_run_dir
from tableprep.sources.tables import write_table

WORDS = 5
BANDS = 30
ROWS = 6
STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(texts: pa.Array, size: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(a hash of each shingle, bounds of the texts). A text with fewer than ``size`` words is one
    shingle; one without words has none."""
    codes, distinct, bounds = words(texts)
    n = np.diff(bounds)
    padded = np.where((n > 0) & (n < size), size, n)
    starts = np.concatenate([[0], np.cumsum(padded)])
    word = np.zeros(starts[-1], np.uint64)
    word[np.arange(len(codes)) + np.repeat(starts[:-1] - bounds[:-1], n)] = hashes(distinct)[codes]
    key = np.zeros(max(len(word) - size + 1, 0), np.uint64)
    for i in range(size):
        key = mix(key * STEP + word[i:i + len(key)])
    counts = np.maximum(padded - size + 1, 0)
    whole = np.repeat(starts[:-1], counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return key[whole], np.concatenate([[0], np.cumsum(counts)])


def weighted(key: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (shingle, text) with the number of times that the shingle occurs there."""
    both = mix(key + text.astype(np.uint64) * STEP)
    ordered = np.sort(both)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return key, text, np.ones(len(key))
    again = twice[np.minimum(np.searchsorted(twice, both), len(twice) - 1)] == both
    _, first, count = np.unique(both[again], return_index=True, return_counts=True)
    return (np.concatenate([key[~again], key[again][first]]), np.concatenate([text[~again], text[again][first]]),
            np.concatenate([np.ones((~again).sum()), count]))


def signatures(key: np.ndarray, text: np.ndarray, weight: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """The shingle that arrives first in each register of each text."""
    first, found = np.full(texts * registers, np.inf), np.zeros(texts * registers, np.uint64)
    limit, time, turn = np.full(texts, np.inf), np.zeros(len(key)), 0
    while len(key):
        turn += 1
        draw = mix(key + np.uint64(turn * int(STEP) % 2 ** 64))
        time = time - np.log(((draw >> np.uint64(11)).astype(float) + 1) * 2.0 ** -53) / weight
        cell = text * registers + ((draw & np.uint64(2047)) * np.uint64(registers) >> np.uint64(11)).astype(np.int64)
        near = time < first[cell]
        np.minimum.at(first, cell[near], time[near])
        won = np.flatnonzero(near)[time[near] == first[cell[near]]]
        found[cell[won]] = key[won]
        open_texts = np.flatnonzero(np.bincount(text, minlength=texts))
        limit[open_texts] = first.reshape(texts, registers)[open_texts].max(1)
        on = time < limit[text]
        key, text, weight, time = key[on], text[on], weight[on], time[on]
    return found.reshape(texts, registers)


def bands(texts: pa.Array, count: int = BANDS, rows: int = ROWS, size: int = WORDS) -> list:
    """``count`` hashes of each text's signature in bands of ``rows`` registers; none without words."""
    key, bounds = shingles(texts, size)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    sign = signatures(*weighted(key, text), len(texts), count * rows).reshape(len(texts), count, rows)
    out = np.broadcast_to(np.arange(count, dtype=np.uint64), (len(texts), count))
    for i in range(rows):
        out = mix(out * STEP + sign[:, :, i])
    some = np.diff(bounds) > 0
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(some * count)]).astype(np.int32), out[some].ravel().view(np.int64))


def profiles(texts: pa.Array, size: int = WORDS) -> pa.Array:
    """Each text's shingles as sorted 32-bit hashes, repeated as often as they occur."""
    key, bounds = shingles(texts, size)
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(bounds))
    ordered = np.sort((text << np.uint64(32)) | (key >> np.uint64(32))).astype(np.uint32)
    return binaries(ordered.view(np.uint8), bounds * 4)


def probability_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """The probability Jaccard of two sorted arrays of shingles; without repeats, the plain Jaccard."""
    (a, x), (b, y) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
    at = np.minimum(np.searchsorted(b, a), len(b) - 1)
    shared = b[at] == a
    n = int(shared.sum())
    if x.max() == 1 and y.max() == 1:
        return n / (len(a) + len(b) - n)
    in_a, in_b = x[shared].astype(float), y[at[shared]].astype(float)
    alone_a, alone_b = x.sum() - in_a.sum(), y.sum() - in_b.sum()
    ratio, which = np.unique(in_a / in_b, return_inverse=True)
    total = np.array([np.maximum(in_a, r * in_b).sum() + alone_a + r * alone_b for r in ratio])
    return float((in_a / total[which]).sum()) if n else 0.0


def links_between(sets: list[np.ndarray], group: np.ndarray, side: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Links that join different groups of texts; those that add nothing to the others are left out."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    cell, times = np.unique((np.concatenate(sets).astype(np.uint64) << np.uint64(32)) | owner.astype(np.uint64), return_counts=True)
    shingle, text = cell >> np.uint64(32), (cell & np.uint64(0xFFFFFFFF)).astype(np.int64)
    _, column, df = np.unique(shingle, return_inverse=True, return_counts=True)
    many = df[column] > 1
    column, text, times = (np.cumsum(df > 1) - 1)[column[many]], text[many], times[many]
    # over the shingles that i shares with j: the sum of i's counts, of their squares, and of the products
    mass, square, product = np.zeros((3, len(sets), len(sets)))
    for at in range(0, int((df > 1).sum()), 4096):
        lo, hi = np.searchsorted(column, [at, at + 4096])
        weight = np.zeros((len(sets), 4096), np.float32)
        weight[text[lo:hi], column[lo:hi] - at] = times[lo:hi]
        present = (weight > 0).astype(np.float32)
        mass += weight @ present.T
        square += (weight * weight) @ present.T
        product += weight @ weight.T
    total = np.array([len(s) for s in sets], float)
    alike = square + square.T - 2 * product < 0.5  # shared shingles occur equally often, so the Jaccard follows
    sure = alike & (mass >= least * (total[:, None] + total[None, :] - mass) - 1e-6)
    share = mass / total[:, None]  # no probability Jaccard exceeds the shared part of either text
    likely = sure | (~alike & (np.minimum(share, share.T) >= least))
    likely &= group[:, None] < group[None, :]
    if side.any():
        likely &= side[:, None] != side[None, :]
    head = {int(g): int(g) for g in group}

    def root(g: int) -> int:
        while head[g] != g:
            head[g] = g = head[head[g]]
        return g

    out = []
    for i, j in zip(*np.nonzero(likely)):
        a, b = root(int(group[i])), root(int(group[j]))
        if a != b and (sure[i, j] or probability_jaccard(sets[i], sets[j]) >= least):
            head[max(a, b)] = min(a, b)
            out.append((int(group[i]), int(group[j])))
    return out


def text_duplicates(docs: DataFrame, row_id: str = "doc_id", text: str = "text", least: float = 0.8, size: int = WORDS,
                    count: int = BANDS, rows: int = ROWS, run_dir: str | None = None) -> DataFrame:
    """One row per input row: its id, ``group_id`` (the smallest id among the texts reachable over
    links of similarity ``least`` or more) and ``kept`` (the row has that id).

    Equal texts are always linked. Texts that are null or without a word link with nothing. Rows that
    repeat an id get their own text's group. A pair at the limit of 0.8 is missed with a chance of
    (1 - 0.8**rows)**count, about one in ten thousand with the defaults, and less when more similar.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "text-duplicates", run_dir)
    named = docs.select(F.col(row_id).alias("row_id"), F.sha2(F.col(text), 256).alias("same"), F.col(text).alias("text"))
    signed = derive(named, "text", lambda t: [bands(t, count, rows, size)], "bands array<long>", ["row_id", "same"])
    signed = write_table(signed.withColumn("same", F.when(F.size("bands") > 0, F.col("same"))), f"{run}/signed")
    distinct = (signed.where("same is not null").groupBy("same").agg(F.min("row_id").alias("first_id"), F.first("bands").alias("bands"))
                .withColumn("vertex", F.monotonically_increasing_id()))
    distinct = write_table(distinct, f"{run}/distinct")

    in_bands = distinct.select("vertex", F.explode("bands").alias("bucket"))
    hubs = in_bands.groupBy("bucket").agg(F.min("vertex").alias("hub"), F.count("*").alias("n")).where("n > 1").select("bucket", "hub")
    members = write_table(in_bands.join(hubs, "bucket"), f"{run}/members")
    candidates = members.select("vertex").distinct().join(distinct.select("vertex", "same"), "vertex")
    texts = named.select("same", "text").join(candidates, "same").dropDuplicates(["vertex"])
    sets = write_table(derive(texts, "text", lambda t: [profiles(t, size)], "shingles binary", ["vertex"]), f"{run}/sets")

    def verify(batches):
        for b in batches:
            pairs = zip(b.column("shingles").to_pylist(), b.column("others").to_pylist())
            same = [probability_jaccard(np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)) >= least for x, y in pairs]
            yield b.select(["src", "dst"]).filter(pa.array(same, pa.bool_()))

    pairs = members.where("vertex != hub").select(F.col("vertex").alias("src"), F.col("hub").alias("dst")).distinct()
    pairs = (pairs.join(sets.withColumnRenamed("vertex", "src"), "src")
             .join(sets.select(F.col("vertex").alias("dst"), F.col("shingles").alias("others")), "dst"))
    links = write_table(pairs.select("src", "dst", "shingles", "others").mapInArrow(verify, "src long, dst long"), f"{run}/links")
    grouped = write_table(connected_components(sets.select("vertex"), links), f"{run}/grouped")

    # Buckets whose texts are still in several groups; equal buckets of different bands count once.
    open_buckets = (members.select("vertex", "bucket").join(grouped, "vertex").groupBy("bucket")
                    .agg(F.min("component").alias("lo"), F.max("component").alias("hi"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("vertex")).alias("all"))
                    .where("lo < hi").groupBy("n", "all").agg(F.min("bucket").alias("bucket")).select("bucket"))
    rest = members.select("vertex", "bucket").join(open_buckets, "bucket").join(grouped, "vertex").join(sets, "vertex")

    def compare(group: pa.Table) -> pa.Table:
        found = links_between([np.frombuffer(s, np.uint32) for s in group["shingles"].to_pylist()], group["component"].to_numpy(), group["side"].to_numpy(), least)
        return pa.table({"src": pa.array([a for a, _ in found], pa.int64()), "dst": pa.array([b for _, b in found], pa.int64())})

    more = write_table(block_pairs(rest, "bucket", "vertex", 256).groupBy("bucket", "left", "right").applyInArrow(compare, "src long, dst long"), f"{run}/more")
    merged = connected_components(grouped.select(F.col("component").alias("vertex")).distinct(), more)
    group = grouped.join(merged.select(F.col("vertex").alias("component"), F.col("component").alias("final")), "component").select("vertex", "final")
    whole = write_table(distinct.select("same", "vertex", "first_id").join(group, "vertex", "left").withColumn("final", F.coalesce("final", "vertex")), f"{run}/final")
    smallest = whole.groupBy("final").agg(F.min("first_id").alias("group_id"))
    out = signed.select("row_id", "same").join(whole.join(smallest, "final").select("same", "group_id"), "same", "left")
    group_id = F.coalesce("group_id", "row_id")
    return out.select(F.col("row_id").alias(row_id), group_id.alias("group_id"), F.col("row_id").eqNullSafe(group_id).alias("kept"))

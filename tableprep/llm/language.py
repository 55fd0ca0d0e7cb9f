"""Language identification by cross-parsing: how few phrases of known text make up a new one.

For each language a suffix automaton holds every substring of a sample of labelled text. A new text
is read through it phrase by phrase, each the longest match in the sample. The number of phrases
times the bits that point to one (the logarithm of the sample's length), over the text's length,
estimates the cross-entropy of the text against that language; the lowest one wins.

Texts are compared by their letters: case is folded for ASCII and Latin-1, and anything between
letters counts as one gap. Texts are read whole, in blocks that all advance in step; a phrase ends
where its block does.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableprep.llm.words import LOWER, derive, flat

BLOCK = 256
UNKNOWN = "und"
GAP, PAD = 0, 1

FOLD = LOWER.copy()
FOLD[:0x80][~np.isin(np.arange(0x80), np.arange(ord("A"), ord("Z") + 1)) & ~np.isin(np.arange(0x80), np.arange(ord("a"), ord("z") + 1))] = GAP


def fold(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts as folded bytes with single gaps, and their new offsets."""
    out = FOLD[data]
    capital = (data[1:] >= 0x80) & (data[1:] < 0x9F) & (data[1:] != 0x97) & (data[:-1] == 0xC3)
    out[1:][capital] += 0x20
    keep = out != GAP
    keep[1:] |= out[:-1] != GAP  # the first byte of a gap stays
    return out[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """The transitions of each state; state 0 begins every substring of ``symbols``."""
    moves, link, length, last = [{}], [-1], [0], 0
    for c in symbols:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at != -1 and c not in moves[at]:
            moves[at][c] = new
            at = link[at]
        if at != -1:
            to = moves[at][c]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                copy = len(moves)
                moves.append(dict(moves[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = link[new] = copy
                while at != -1 and moves[at].get(c) == to:
                    moves[at][c] = copy
                    at = link[at]
        last = new
    return moves


class CrossParser:
    """Counts phrases of texts against the sample of each language."""

    def __init__(self, samples: tuple[tuple[str, bytes], ...]):
        self.names = [name for name, _ in samples]
        folded = [fold(np.frombuffer(s, np.uint8), np.array([0, len(s)]))[0] for _, s in samples]
        known = np.unique(np.concatenate([*folded, [GAP]]))
        self.code = np.full(256, len(known) + 1, np.uint8)  # the last code: in no sample
        self.code[known] = np.where(known == GAP, GAP, np.arange(len(known)) + 1)
        self.tables, self.bits = [], []
        for text in folded:
            moves = suffix_automaton(self.code[text].tolist())
            moves.append({})  # the state after a symbol that the sample lacks: any other begins a phrase
            table = np.full((len(moves), len(known) + 2), -1, np.int32)
            for state, to in enumerate(moves):
                table[state, list(to)] = list(to.values())
            # state * 2, plus 1 where the longest match has ended and a new phrase begins
            again = np.where(table[0] < 0, len(moves) - 1, table[0]) * 2 + 1
            table = np.where(table < 0, again, table * 2)
            table[:, PAD] = np.arange(len(moves)) * 2
            self.tables.append(table.ravel())
            self.bits.append(math.log2(max(len(text), 2)))
        self.width = len(known) + 2

    def phrases(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(phrases of each text by language, letters and gaps of each text)."""
        data, offsets = fold(*flat(texts))
        lengths = np.diff(offsets)
        blocks = -(-lengths // BLOCK)
        first = np.concatenate([[0], np.cumsum(blocks)])
        cells = np.full(int(first[-1]) * BLOCK, PAD, np.uint8)
        cells[np.arange(len(data)) + np.repeat(first[:-1] * BLOCK - offsets[:-1], lengths)] = self.code[data]
        columns = np.ascontiguousarray(cells.reshape(-1, BLOCK).T)
        counts = np.zeros((len(self.names), len(lengths)))
        owner = np.repeat(np.arange(len(lengths)), blocks)
        for i, table in enumerate(self.tables):
            state, ended = np.zeros(columns.shape[1], np.int32), np.ones(columns.shape[1], np.int32)
            for column in columns:
                step = table[state * self.width + column]
                ended += step & 1
                state = step >> 1
            counts[i] = np.bincount(owner, ended, len(lengths))
        return counts, lengths

    def __call__(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """(best language, its share of the languages' likelihoods, its bits per letter)."""
        counts, lengths = self.phrases(texts)
        bits = counts * np.array(self.bits)[:, None]
        best = bits.argmin(0)
        share = 1 / np.exp2(np.maximum(bits.min(0) - bits, -1000)).sum(0)
        return [self.names[i] for i in best], share, bits.min(0) / np.maximum(lengths, 1)


@functools.lru_cache(maxsize=1)
def cross_parser(samples: tuple[tuple[str, bytes], ...]) -> CrossParser:
    """The automata for these samples, built once in each Python worker."""
    return CrossParser(samples)


def language_samples(labelled: DataFrame, text: str = "text", lang: str = "lang", texts: int = 200, symbols: int = 160_000) -> tuple[tuple[str, bytes], ...]:
    """Bounded samples of labelled text: about ``texts`` distinct texts per language, chosen by hash,
    of which each gives an equal part of the ``symbols`` bytes that all languages share.

    Rows without a label or without a letter teach nothing.
    """
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    counts = {r[0]: max(r[1], 1) for r in rows.groupBy("lang").agg(F.approx_count_distinct("text")).collect()}
    if not counts:
        return ()
    most = symbols // len(counts)
    share = F.lit(0.0)
    for name, n in counts.items():
        share = F.when(F.col("lang") == name, min(1.0, 4 * texts / n)).otherwise(share)
    by_hash = F.xxhash64("text")
    picked = (rows.where(F.pmod(by_hash, F.lit(1_000_000)) < share * 1_000_000)
              .groupBy("lang", by_hash.alias("hash")).agg(F.min(F.substring("text", 1, most)).alias("text")))
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("hash", "text"))
    found: dict[str, list[str]] = {}
    for r in picked.withColumn("nth", nth).where(F.col("nth") <= texts).orderBy("lang", "nth").collect():
        found.setdefault(r["lang"], []).append(r["text"])
    out = []
    for name, parts in sorted(found.items()):
        left, pieces = most, []
        for i, part in enumerate(sorted(parts, key=len)):  # what short texts leave over goes to longer ones
            piece = part.encode()[:left // (len(parts) - i)]
            pieces.append(piece)
            left -= len(piece)
        out.append((name, b" ".join(pieces)))
    return tuple(out)


def most_bits(labelled: DataFrame, text: str = "text", lang: str = "lang", margin: float = 1.5) -> float | None:
    """The bits per letter above which a text is in none of the labelled languages.

    Four fifths of the distinct texts teach the languages and the others are measured. The limit is
    ``margin`` times what 99 % of a language's texts stay under, for the language that needs most. It
    is None where no text is left to measure.
    """
    by_hash = F.xxhash64(F.col(text), F.lit("measured"))
    measured = F.pmod(by_hash, F.lit(5)) == 0
    rows = labelled.where(F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"), by_hash.alias("hash"), measured.alias("measured"))
    found = identify_language(rows.where("measured"), language_samples(rows.where("not measured")), keep=["lang", "hash"]).where("lang_pred = lang")
    distinct = found.groupBy("lang", "hash").agg(F.min("lang_bits").alias("bits"))
    usual = distinct.groupBy("lang").agg(F.percentile_approx("bits", 0.99).alias("bits")).agg(F.max("bits")).first()[0]
    return None if usual is None else margin * usual


def identify_language(docs: DataFrame, samples: tuple[tuple[str, bytes], ...], text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (0 to 1: its share of all languages' likelihoods) and
    ``lang_bits`` (bits per letter under that language).

    A null text, one without a letter, and any text when there are no samples get ``und``, 0 and
    null. Ties go to the first language by name. No row is dropped.
    """
    unread = ~F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    docs = docs.withColumn("__unread", unread)
    keep = None if keep is None else [*keep, "__unread"]

    def run(texts: pa.Array) -> list:
        return list(cross_parser(samples)(texts)) if samples else [[UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))]

    out = derive(docs, text, run, "lang_pred string, lang_score double, lang_bits double", keep)
    unread = F.col("__unread") | F.lit(not samples)
    return (out.withColumn("lang_pred", F.when(unread, UNKNOWN).otherwise(F.col("lang_pred")))
            .withColumn("lang_score", F.when(unread, 0.0).otherwise(F.col("lang_score")))
            .withColumn("lang_bits", F.when(~unread, F.col("lang_bits"))).drop("__unread"))

"""Tokens of two vocabularies aligned over the same bytes, and how often each pair of ids meets.

Two tokens are linked where their byte ranges overlap. Places where tokens of both vocabularies end
cut a text into groups. In most groups one token faces one token of the same bytes; which id that is
on the other side is known beforehand, so such groups are counted in a vector as long as the
vocabulary. Only the pairs of all other groups are shuffled.

No token of either vocabulary runs from a word into a space, tab or line feed, so a text's alignment is that of
its words, one after another. Texts are handled in blocks: each distinct word of a block is aligned
once, and a block's distinct pairs fetch their corpus-wide counts in one join.
"""

from __future__ import annotations

import functools
import hashlib
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableprep.llm.tokens import ByteLevelTokens
from tableprep.llm.words import SPACE, binaries, derive, flat, slices, spaced_words, take
from tableprep.session import new_run_dir
from tableprep.sources.tables import write_table

BLOCK_BYTES = 8_000_000
SPACE_MARK = "▁"
CUTS = np.zeros(256, bool)
CUTS[[0x20, 0x09, 0x0A]] = True  # no token runs from another character into these; some end in a carriage return
FIGURES = ["n_a", "n_b", "n_groups", "n_links"]


class PieceTokens:
    """Ids and bytes of a ``sentencepiece`` vocabulary with byte fallback, which adds a space before a text."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.is_byte = np.array([self.model.is_byte(i) for i in range(len(pieces))])
        self.bytes = [bytes([int(p[1:-1], 16)]) if byte else p.replace(SPACE_MARK, " ").encode() for p, byte in zip(pieces, self.is_byte)]
        if any(CUTS[b] and not SPACE[a] for p in self.bytes for a, b in zip(p, p[1:])):
            raise ValueError(f"{path}: a piece runs from a word into white space, so words can't be encoded apart")
        self.space = self.model.piece_to_id(SPACE_MARK)

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, bounds) of words that each begin with white space; a first space is the one that the model adds."""
        texts = [w.decode() for w in words.to_pylist()]
        spaced = [t[0] == " " for t in texts]
        coded = self.model.encode([t[s:] for t, s in zip(texts, spaced)], num_threads=1)
        coded = [ids if s and ids else [self.space] if s else ids[1:] for ids, s in zip(coded, spaced)]
        bounds = np.concatenate([[0], np.cumsum([len(ids) for ids in coded])]).astype(np.int64)
        return np.fromiter((i for ids in coded for i in ids), np.int64, bounds[-1]), bounds


class Aligner:
    """Both vocabularies, and for each id of the first the id of the same bytes in the second (-1: none)."""

    def __init__(self, vocabulary: str, pieces: str):
        self.a = ByteLevelTokens(vocabulary)
        self.a.whole.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = PieceTokens(pieces)
        self.b_bytes = pa.array(self.b.bytes, pa.large_binary())
        self.b_width = np.array([len(p) for p in self.b.bytes])
        self.same = np.full(len(self.a.width), -1)
        by_bytes = {p: i for i, p in enumerate(self.b.bytes) if self.b.is_byte[i]} | {p: i for i, p in enumerate(self.b.bytes) if not self.b.is_byte[i]}
        for i in np.flatnonzero(self.a.width):
            self.same[i] = by_bytes.get(self.a.fast.decode_single_token_bytes(int(i)), -1)
        ends = [f"{i}{c}".encode() for n, last in ((len(self.same), "|"), (len(self.b.bytes), ";")) for i in range(n) for c in (",", last)]
        self.written = pa.array(ends, pa.large_binary())

    def align(self, distinct: pa.Array) -> dict:
        """The alignment of each distinct word; one whose bytes the second vocabulary changes has none."""
        text, offsets = flat(distinct)
        ids, ends = flat(self.a.pieces(distinct))
        a, a_bounds = np.ascontiguousarray(ids).view(np.uint32).astype(np.int64), ends // 4
        b, b_bounds = self.b.encode(distinct)
        spelled, at = flat(self.b_bytes.take(pa.array(b)))
        at = at[b_bounds]
        good = np.diff(at) == np.diff(offsets)
        if not good.all() or (spelled != text).any():
            good = np.array([spelled[s:t].tobytes() == text[u:v].tobytes() for s, t, u, v in zip(at, at[1:], offsets, offsets[1:])])
            a, b = a[np.repeat(good, np.diff(a_bounds))], b[np.repeat(good, np.diff(b_bounds))]
            a_bounds, b_bounds, offsets = (np.concatenate([[0], np.cumsum(np.diff(x) * good)]) for x in (a_bounds, b_bounds, offsets))
        a_end, b_end = np.zeros((2, offsets[-1]), bool)
        a_end[np.cumsum(self.a.width[a]) - 1] = True
        b_end[np.cumsum(self.b_width[b]) - 1] = True
        end = np.flatnonzero(a_end | b_end)  # each stretch between two ends is the overlap of one pair
        nth_a, nth_b = np.cumsum(a_end) - a_end, np.cumsum(b_end) - b_end
        closed = a_end[end] & b_end[end]
        alone = closed & np.concatenate([[True], closed[:-1]])
        bounds = np.searchsorted(end, offsets)
        return {"a": a, "b": b, "a_bounds": a_bounds, "b_bounds": b_bounds, "good": good, "bounds": bounds, "closed": closed, "alone": alone,
                "link_a": nth_a[end], "link_b": nth_b[end]}

    def groups(self, found: dict) -> tuple[np.ndarray, np.ndarray]:
        """(text, offsets) of each word's groups: ids of both sides, as in "5,7|9;8|2;"."""
        ends = found["closed"]
        a_before, b_before = (np.concatenate([[0], found[x][ends] + 1]) for x in ("link_a", "link_b"))
        order = np.empty(len(found["a"]) + len(found["b"]), np.int64)
        for ids, own, other, shift, skip in ((found["a"], a_before, b_before, 0, 0), (found["b"], b_before, a_before, 2 * len(self.same), 1)):
            nth = np.arange(len(ids))
            group = np.searchsorted(own, nth, "right") - 1
            last = nth + 1 == own[np.minimum(group + 1, len(own) - 1)]
            order[nth + other[np.minimum(group + skip, len(other) - 1)]] = shift + 2 * ids + last
        return take(self.written, order, found["a_bounds"] + found["b_bounds"])


@functools.lru_cache(maxsize=1)
def aligner(vocabulary: str, pieces: str) -> Aligner:
    """The aligner for two vocabulary files, kept for the life of a Python worker."""
    return Aligner(vocabulary, pieces)


def spaced(texts: pa.Array) -> pa.Array:
    """Texts behind a space each; a null or empty text stays empty."""
    texts = texts.fill_null("")
    return pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))


def packed(*arrays: np.ndarray) -> bytes:
    """Arrays of 32-bit integers as one compressed byte string."""
    sizes = np.array([len(arrays), *(len(x) for x in arrays)], np.int32)
    raw = b"".join(x.astype(np.int32).tobytes() for x in (sizes, *arrays))
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def unpacked(body: bytes) -> list[np.ndarray]:
    values = np.frombuffer(pa.decompress(body[8:], int.from_bytes(body[:8], "little"), "zstd", asbytes=True), np.int32)
    n = values[0]
    return np.split(values[n + 1:], np.cumsum(values[1:n + 1])[:-1])


def align_blocks(docs: DataFrame, vocabulary: str, pieces: str, text: str, keep: list[str]) -> DataFrame:
    """Rows of four kinds: each document's figures; one row for a block with its words as codes; the
    block's pairs that stand in no group of two equal tokens; and a task's counts of equal tokens."""
    keep_schema = [docs.schema[c] for c in keep]
    schema = StructType([*keep_schema, *StructType.fromDDL(
        "__block long, __nth int, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, __body binary, __pair int, __a int, __b int, __n long")])
    for f in schema:
        f.nullable = True

    def run(batches):
        def rows(size: int, **columns) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(size, kinds[f.name])) if isinstance(columns.get(f.name), pa.Array) or f.name not in columns
                                               else pa.array(columns[f.name], kinds[f.name]) for f in schema], names=schema.names)

        tool, equal, kinds = aligner(vocabulary, pieces), None, {}
        for batch in slices(batches, "__text", BLOCK_BYTES):
            if not kinds:
                kinds = {f.name: batch.column(f.name).type for f in keep_schema} | {
                    "__block": pa.int64(), "__nth": pa.int32(), **dict.fromkeys([*FIGURES, "__n"], pa.int64()), "groups_sha256": pa.string(), "__body": pa.binary(),
                    **dict.fromkeys(["__pair", "__a", "__b"], pa.int32())}
                equal = np.zeros(len(tool.same), np.int64)
            codes, distinct, bounds = spaced_words(spaced(batch.column("__text")), CUTS)
            found = tool.align(distinct)
            text_of = np.repeat(np.arange(len(batch)), np.diff(bounds))
            fine = np.bincount(text_of, ~found["good"][codes], len(batch)) == 0
            written, ends = take(binaries(*tool.groups(found)), codes, bounds)
            written = memoryview(np.ascontiguousarray(written))
            digests = [hashlib.sha256(written[s:t - 1]).hexdigest() if t > s and ok else "" for s, t, ok in zip(ends.tolist(), ends[1:].tolist(), fine.tolist())]
            link_bounds = found["bounds"]
            n_groups = np.diff(np.concatenate([[0], np.cumsum(found["closed"])])[link_bounds])
            figures = [np.bincount(text_of, n[codes], len(batch)).astype(np.int64) * fine
                       for n in (np.diff(found["a_bounds"]), np.diff(found["b_bounds"]), n_groups, np.diff(link_bounds))]
            times = np.repeat(np.bincount(codes[fine[text_of]], minlength=len(distinct)), np.diff(link_bounds))
            a, b = found["a"][found["link_a"]], found["b"][found["link_b"]]
            regular = found["alone"] & (tool.same[a] == b)
            equal += np.bincount(a[regular], times[regular], len(equal)).astype(np.int64)
            pair, code = np.unique(a[~regular] << 32 | b[~regular], return_inverse=True)
            link = a.copy()
            link[~regular] = len(equal) + code
            codes = codes[fine[text_of]]
            body = packed(codes, np.concatenate([[0], np.cumsum(np.diff(bounds) * fine)]), link, link_bounds)
            block = uuid.uuid4().int >> 65
            yield rows(len(batch), **{f.name: batch.column(f.name) for f in keep_schema}, __block=[block] * len(batch), __nth=np.arange(len(batch)),
                       **dict(zip(FIGURES, figures)), groups_sha256=digests)
            yield rows(1, __block=[block], __body=[body])
            n = np.bincount(code, times[~regular], len(pair)).astype(np.int64)
            yield rows(len(pair), __block=[block] * len(pair), __pair=np.arange(len(pair)), __a=pair >> 32, __b=pair & 0xFFFFFFFF, __n=n)
        if equal is not None and equal.any():
            a = np.flatnonzero(equal)
            yield rows(len(a), __a=a, __b=tool.same[a], __n=equal[a])

    return docs.select(*keep, F.col(text).alias("__text")).mapInArrow(run, schema)


def align_tokens(docs: DataFrame, vocabulary: str, pieces: str, text: str = "text", keep: list[str] | None = None, run_dir: str | None = None) -> DataFrame:
    """Align every text's tokens in a byte-level BPE (A, a ``tokenizers`` file) and a ``sentencepiece`` model (B).

    Adds ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links whose pair is met most
    often of all pairs with its B id, ties included), ``count_sum`` (over the links, how often their pair is
    met in all texts) and ``groups_sha256`` (of the groups written as "a1,a2|b1;a3|b2", ``token_groups``).
    Both encode the text behind one space; strings of special tokens are ordinary text. Texts that are null,
    empty or changed by B have no tokens: zeros and an empty string. Repeated rows count each.

    The pairs with their counts stay as table ``links`` (a_id, b_id, n) in ``run_dir``. What comes to the
    driver and goes to the tasks is one number for each id of a vocabulary.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "token-alignment", run_dir)
    added = [*FIGURES, "n_best", "count_sum", "groups_sha256"]
    keep = [c for c in (docs.columns if keep is None else keep) if c not in added]
    blocks = write_table(align_blocks(docs, vocabulary, pieces, text, keep), f"{run}/blocks")
    met = blocks.where("__a is not null")
    counted = met.groupBy(F.col("__a").alias("a_id"), F.col("__b").alias("b_id")).agg(F.sum("__n").alias("n"), F.bool_or(F.col("__pair").isNull()).alias("equal"))
    counted = write_table(counted, f"{run}/links")
    best = np.zeros(1 + (counted.agg(F.max("b_id")).first()[0] or 0), np.int64)
    for r in counted.groupBy("b_id").agg(F.max("n").alias("n")).toLocalIterator():
        best[r.b_id] = r.n
    equal = counted.where("equal").select("a_id", "b_id", "n").toArrow()
    shared = spark.sparkContext.broadcast((best, *(equal[c].to_numpy() for c in ("a_id", "b_id", "n"))))

    pairs = met.where("__pair is not null").select("__block", "__pair", "__a", "__b").join(
        counted.select(F.col("a_id").alias("__a"), F.col("b_id").alias("__b"), F.col("n").alias("__n")), ["__a", "__b"]).drop("__a")
    others = blocks.where("__a is null").drop("__a", "__b", "__pair", "__n")
    schema = StructType([*(blocks.schema[c] for c in keep), *StructType.fromDDL(
        "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")])

    def look_up(block: pa.Table) -> pa.Table:
        best, a, b, n = shared.value
        known = block.filter(pc.is_valid(block["__pair"]))
        texts = block.filter(pc.is_valid(block["__nth"])).sort_by("__nth")
        codes, bounds, link, link_bounds = unpacked(block["__body"].drop_null()[0].as_py())
        size = len(aligner(vocabulary, pieces).same)
        count, top = np.zeros((2, size + len(known)), np.int64)
        count[a], top[a] = n, n == best[b]
        at = size + known["__pair"].to_numpy()
        count[at] = known["__n"].to_numpy()
        top[at] = count[at] == best[known["__b"].to_numpy()]
        sums = []
        for x in (top, count):
            by_word = np.concatenate([[0], np.cumsum(x[link])])
            by_text = np.concatenate([[0], np.cumsum((by_word[link_bounds[1:]] - by_word[link_bounds[:-1]])[codes])])
            sums.append(pa.array(by_text[bounds[1:]] - by_text[bounds[:-1]]))
        new = dict(zip(("n_best", "count_sum"), sums))
        return pa.table([new.get(f.name, texts[f.name] if f.name in texts.column_names else None) for f in schema], names=schema.names)

    return others.unionByName(pairs, allowMissingColumns=True).groupBy("__block").applyInArrow(look_up, schema)


def token_groups(docs: DataFrame, vocabulary: str, pieces: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``token_groups``: each text's groups of aligned tokens as "a1,a2|b1;a3|b2", '' where it has no tokens."""
    def run(texts: pa.Array) -> list:
        tool = aligner(vocabulary, pieces)
        codes, distinct, bounds = spaced_words(spaced(texts), CUTS)
        found = tool.align(distinct)
        fine = np.bincount(np.repeat(np.arange(len(texts)), np.diff(bounds)), ~found["good"][codes], len(texts)) == 0
        written, ends = take(binaries(*tool.groups(found)), codes, bounds)
        return [pa.array([written[s:max(s, t - 1)].tobytes() if ok else b"" for s, t, ok in zip(ends, ends[1:], fine)], pa.binary())]

    return derive(docs, text, run, "token_groups string", keep)

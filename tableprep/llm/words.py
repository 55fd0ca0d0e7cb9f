"""Whole texts as flat arrays, for work on Arrow batches inside Spark tasks.

A batch of texts is one byte buffer with offsets. Words are cut out of it at once, and Arrow's
dictionary encoding finds the distinct ones, so whatever depends on a word alone (its tokens, its
hash) is computed once per distinct word of a batch and gathered back by code.

White space is the ASCII set ``\\x20 \\x09-\\x0D`` everywhere; a null text is an empty text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

BATCH_BYTES = 6_000_000


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose ``column`` holds about ``most`` bytes (one row at least)."""
    for batch in batches:
        _, offsets = flat(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to
        pa.default_memory_pool().release_unused()  # the JVM beside this worker may need it


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets): text i is ``bytes[offsets[i]:offsets[i + 1]]``."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    if texts.null_count:
        texts = texts.fill_null("" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def binaries(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow array of the byte strings between successive offsets."""
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))])


def encode(pieces: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """(codes, distinct pieces)."""
    coded = pieces.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False), coded.dictionary


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(inside, lengths, bounds): bytes that belong to words, each word's length in bytes, and
    where each text's words begin: those of text i are ``bounds[i]:bounds[i + 1]``."""
    inside = ~SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]  # starts of the texts that aren't empty
    first[edges] = inside[edges]
    last[edges[1:] - 1] = inside[edges[1:] - 1]
    starts = np.flatnonzero(first)
    return inside, np.flatnonzero(last) + 1 - starts, np.searchsorted(starts, offsets)


def words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """(codes, distinct words, bounds): the words of text i are ``codes[bounds[i]:bounds[i + 1]]``."""
    data, offsets = flat(texts)
    inside, lengths, bounds = word_spans(data, offsets)
    letters = data[inside]
    if lower:
        letters = LOWER[letters]
    return *encode(binaries(letters, np.concatenate([[0], np.cumsum(lengths)]))), bounds


def spaced_words(texts: pa.Array, before: np.ndarray = SPACE) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Like ``words``, but each piece is a word with the white space before it, so the pieces
    make up the whole text.

    Byte-level BPE vocabularies never merge a character with white space after it. A cut is made
    only after a character that is surely no white space (ASCII, or a Latin letter of two bytes),
    so every piece has the tokens that it has within the text. ``before`` marks the bytes before which
    a cut may be made.
    """
    data, offsets = flat(texts)
    space = before[data]
    solid = (data > 0x20) & (data < 0x7F)
    solid[1:] |= (data[1:] >= 0x80) & (data[:-1] == 0xC3)
    cut = np.zeros(len(data), bool)
    cut[1:] = space[1:] & solid[:-1]
    cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    starts = np.flatnonzero(cut)
    return *encode(binaries(data, np.append(starts, len(data)))), np.searchsorted(starts, offsets)


def take(values: pa.Array, codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of the values of each text's codes, one after another."""
    data, ends = flat(values.take(pa.array(codes)))
    return data, ends[bounds]


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit mixing function: equal inputs agree, others differ in about half their bits."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def hashes(pieces: pa.Array, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each byte string."""
    data, offsets = flat(pieces)
    if not len(pieces):
        return np.zeros(0, np.uint64)
    lengths = np.diff(offsets)
    place = np.arange(len(data)) - np.repeat(offsets[:-1], lengths)
    part = mix(data.astype(np.uint64) + (place.astype(np.uint64) << np.uint64(8)) + np.uint64(seed << 48))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part, dtype=np.uint64)])
    return mix(total[offsets[1:]] - total[offsets[:-1]] + lengths.astype(np.uint64))


def derive_rows(df: DataFrame, column: str, compute: Callable[[pa.RecordBatch], list], fields: str, keep: list[str] | None = None,
                also: list[str] | None = None) -> DataFrame:
    """Add columns that ``compute`` makes from batches holding some megabytes of ``column``.

    ``fields`` declares the new columns as DDL; each replaces an input column of its name. Only the
    columns in ``keep`` (all by default) come back, so a text need not travel back from Python;
    ``compute`` also sees those in ``also``.
    """
    added = StructType.fromDDL(fields)
    keep = [c for c in (df.columns if keep is None else keep) if c.lower() not in {n.lower() for n in added.names}]
    schema = StructType([*(df.schema[c] for c in keep), *added])
    kinds = [to_arrow_type(f.dataType) for f in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, column):
            new = [(x if isinstance(x, pa.Array) else pa.array(x)).cast(kind) for x, kind in zip(compute(batch), kinds)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *new], names=schema.names)

    return df.select(*dict.fromkeys([*keep, column, *(also or [])])).mapInArrow(run, schema)


def derive(df: DataFrame, column: str, compute: Callable[[pa.Array], list], fields: str, keep: list[str] | None = None) -> DataFrame:
    """``derive_rows`` for columns that depend on ``column`` alone."""
    return derive_rows(df, column, lambda batch: compute(batch.column(column)), fields, keep)

"""BPE encoding and decoding in batched numpy merge rounds.

The symbols of all distinct words of a batch lie in one flat array. In each round every word
merges its pair of lowest rank, wherever that pair stands in the word; ranks come from a binary
search over the sorted keys of all mergeable pairs. Words that have no such pair left drop out.

Made for vocabularies in the ``tokenizers`` JSON format with byte-level letters and a suffix on the
last symbol of a word, whose text is normalised and then split by one pattern. Ids and decoded
texts equal that library's, with special tokens in a text recognised and none added.
"""

from __future__ import annotations

import functools
import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tableprep.llm.tokens import byte_letters
from tableprep.llm.words import binaries, derive, encode, flat, take, words

NONE = np.iinfo(np.int64).max


class BatchedBpe:
    def __init__(self, path: str):
        import regex
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            text = f.read()
        spec = json.loads(text)
        self.normalize = Tokenizer.from_str(text).normalizer.normalize_str
        self.pattern = regex.compile(next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_names = pa.array([t.encode() for t in self.special], pa.large_binary())
        self.special_ids = pa.array([np.uint32(i).tobytes() for i in self.special.values()], pa.large_binary())
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split
        vocab, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"] or ""
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        letters = {b: c for c, b in byte_letters().items()}
        self.inner = np.array([vocab[letters[b]] for b in range(256)])
        self.last = np.array([vocab[letters[b] + suffix] for b in range(256)])
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs])
        made = np.array([vocab[a + b] for a, b in pairs])
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order, made
        names = {i: t for t, i in [*vocab.items(), *self.special.items()]}
        self.names = pa.array([(names.get(i, "") + " ").encode() for i in range(self.size)], pa.large_binary())

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NONE)

    def merge(self, distinct: pa.Array) -> pa.Array:
        """The ids of each word, as little-endian unsigned 32-bit integers."""
        data, offsets = flat(distinct)
        symbols, lengths = self.inner[data], np.diff(offsets)
        symbols[offsets[1:][lengths > 0] - 1] = self.last[data[offsets[1:][lengths > 0] - 1]]
        owner = np.repeat(np.arange(len(distinct)), lengths)
        done_symbols, done_owner = [], []
        rank = np.full(len(symbols), NONE)
        inner = owner[1:] == owner[:-1]
        rank[:-1][inner] = self.rank(symbols[:-1][inner], symbols[1:][inner])
        while len(symbols):
            starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            least = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(symbols))))
            over = least == NONE
            if over.any():
                done_symbols.append(symbols[over])
                done_owner.append(owner[over])
                symbols, owner, rank, least = (x[~over] for x in (symbols, owner, rank, least))
                if not len(symbols):
                    break
            hit = rank == least
            # where pairs overlap, as in "aaa", every second one of the run counts
            position = np.arange(len(hit))
            begun = np.maximum.accumulate(np.where(hit & ~np.concatenate([[False], hit[:-1]]), position, 0))
            at = np.flatnonzero(hit & ((position - begun) % 2 == 0))
            symbols[at] = self.made[least[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[at] = True
            symbols, owner, rank, changed = (x[keep] for x in (symbols, owner, rank, changed))
            changed[:-1] |= changed[1:]  # the pair on the left of a merged symbol is new as well
            at = np.flatnonzero(changed)
            rank[at] = NONE
            at = at[at + 1 < len(symbols)]
            at = at[owner[at] == owner[at + 1]]
            rank[at] = self.rank(symbols[at], symbols[at + 1])
        owner = np.concatenate([*done_owner, np.zeros(0, np.int64)])
        order = np.argsort(owner, kind="stable")
        ids = np.concatenate([*done_symbols, np.zeros(0, np.int64)])[order].astype(np.uint32)
        ends = np.cumsum(np.bincount(owner, minlength=len(distinct)))
        return binaries(ids.view(np.uint8), np.concatenate([[0], ends]) * 4)

    def parts(self, piece: str) -> list[str]:
        """The words and special tokens in a piece of text without white space."""
        out = []
        for x in self.split_special(piece) if "<" in piece else [piece]:
            out += [x] if x in self.special else self.pattern.findall(x.lower() if x.isascii() else self.normalize(x))
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, bounds): the ids of text i are ``ids[bounds[i]:bounds[i + 1]]``."""
        codes, distinct, bounds = words(texts)
        parts = [self.parts(x.decode()) for x in distinct.to_pylist()]
        part_codes, part_values = encode(pa.array([p.encode() for x in parts for p in x], pa.large_binary()))
        found = pc.index_in(part_values, self.special_names).to_numpy(zero_copy_only=False)
        place = np.where(np.isnan(found), np.arange(len(found)), found + len(found)).astype(np.int64)
        ids = pa.concat_arrays([self.merge(part_values), self.special_ids]).take(pa.array(place))
        part_bounds = np.concatenate([[0], np.cumsum([len(x) for x in parts], dtype=np.int64)])
        data, offsets = take(binaries(*take(ids, part_codes, part_bounds)), codes, bounds)
        return np.ascontiguousarray(data).view(np.uint32), offsets // 4

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The tokens of each text joined by spaces, the decoding of a vocabulary without a decoder."""
        data, offsets = take(self.names, ids.astype(np.int64), bounds)
        keep = np.ones(len(data), bool)
        full = offsets[1:] > offsets[:-1]
        keep[offsets[1:][full] - 1] = False  # no space after a text's last token
        offsets = offsets - np.concatenate([[0], np.cumsum(full)])
        return binaries(data[keep], offsets).cast(pa.large_string())


@functools.lru_cache(maxsize=1)
def batched_bpe(path: str) -> BatchedBpe:
    """The encoder for a vocabulary file, kept for the life of a Python worker."""
    return BatchedBpe(path)


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", keep: list[str] | None = None, decoded: bool = False) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids`` (little-endian unsigned 32-bit integers) of each whole text,
    and with ``decoded`` also ``decoded_text``, the text that these ids decode to.

    ``vocabulary`` is a file that every executor can read. A null or empty text has no tokens and
    decodes to an empty text. Repeated rows stay; added columns replace input columns of their names.
    """
    def run(texts: pa.Array) -> list:
        bpe = batched_bpe(vocabulary)
        ids, bounds = bpe.encode(texts)
        out = [np.diff(bounds), binaries(ids.view(np.uint8), bounds * 4)]
        return [*out, bpe.decode(ids, bounds)] if decoded else out

    return derive(docs, text, run, "n_tokens long, token_ids binary" + ", decoded_text string" * decoded, keep)


def decode_tokens(encoded: DataFrame, vocabulary: str, ids: str = "token_ids", keep: list[str] | None = None) -> DataFrame:
    """Add ``decoded_text`` for the ids in column ``ids``; null ids decode to an empty text."""
    def run(column: pa.Array) -> list:
        data, offsets = flat(column)
        return [batched_bpe(vocabulary).decode(np.ascontiguousarray(data).view(np.uint32), offsets // 4)]

    return derive(encoded, ids, run, "decoded_text string", keep)

"""Token ids of whole texts for byte-level BPE vocabularies in the ``tokenizers`` JSON format."""

from __future__ import annotations

import functools
import json
import os

import numpy as np
import pyarrow as pa

from tableprep.llm.words import SPACE, binaries, flat, spaced_words, take

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable Latin-1
    characters stand for themselves, the other bytes for the letters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteLevelTokens:
    """Encodes with the vocabulary file at ``path``, once per distinct word of a batch.

    Words of ASCII and Latin letters go through ``tiktoken`` in one call, which gives the ids of
    the ``tokenizers`` library several times faster. Words with any other character, with white
    space at their end or with the start of a special token go through that library itself.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
        with open(path, encoding="utf-8") as f:
            text = f.read()
        spec = json.loads(text)
        special = {t["content"] for t in spec["added_tokens"]}
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.whole = Tokenizer.from_str(text)
        self.whole.no_truncation()
        self.whole.no_padding()
        self.width = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self.width[i] = len(token)

    def pieces(self, distinct: pa.Array) -> pa.Array:
        """The ids of each piece, as little-endian unsigned 32-bit integers."""
        data, offsets = flat(distinct)
        odd = (data >= 0x80) & (data != 0xC3)
        odd[1:] &= ~((data[1:] < 0xC0) & (data[:-1] == 0xC3))
        odd[:-1] |= (data[:-1] == ord("<")) & (data[1:] == ord("|"))
        seen = np.concatenate([[0], np.cumsum(odd)])
        slow = seen[offsets[1:]] > seen[offsets[:-1]]
        first = data[np.minimum(offsets[:-1], max(len(data) - 1, 0))] if len(data) else data
        slow |= first > 0x20  # the first word of a text: behind another piece it would merge with it
        slow |= SPACE[data[np.maximum(offsets[1:], 1) - 1]] if len(data) else False  # white space at a text's end: it would merge with the next piece's
        plain = np.flatnonzero(~slow)
        out: list = [b""] * len(distinct)
        joined, ends = flat(distinct.take(pa.array(plain)))
        ids = np.asarray(self.fast.encode_ordinary(joined.tobytes().decode()), np.uint32)
        cuts = np.searchsorted(np.cumsum(self.width[ids]), ends, "right")
        cuts[0] = 0
        fast = binaries(ids.view(np.uint8), cuts * 4)
        rest = np.flatnonzero(slow)
        texts = [b.decode() for b in distinct.take(pa.array(rest)).to_pylist()]
        coded = [np.asarray(e.ids, np.uint32).tobytes() for e in self.whole.encode_batch(texts, add_special_tokens=False)]
        place = np.empty(len(distinct), np.int64)
        place[plain], place[rest] = np.arange(len(plain)), np.arange(len(rest)) + len(plain)
        return pa.concat_arrays([fast, pa.array(coded, pa.large_binary())]).take(pa.array(place))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, bounds): the ids of text i are ``ids[bounds[i]:bounds[i + 1]]``."""
        codes, distinct, bounds = spaced_words(texts)
        data, offsets = take(self.pieces(distinct), codes, bounds)
        return np.ascontiguousarray(data).view(np.uint32), offsets // 4


@functools.lru_cache(maxsize=1)
def byte_level_tokens(path: str) -> ByteLevelTokens:
    """The encoder for a vocabulary file, kept for the life of a Python worker."""
    return ByteLevelTokens(path)

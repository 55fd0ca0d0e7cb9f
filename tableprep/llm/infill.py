"""Fill-in-the-middle training texts, arranged in a piece table.

A document is a list of descriptors (buffer, start, end) over two buffers that never change: the bytes
of the texts and the bytes of the sentinels. Cutting a document splits its descriptor in three, and a
form is an order in which those and the sentinels' descriptors follow each other. Texts are written
and hashed by streaming the descriptors, so no part is copied to move it. Restoring works on the
finished text alone: it is cut at its sentinels, and the inverse order puts the parts back.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.llm.words import derive_rows, flat

SENTINELS = b"<P><S><M>"  # before the prefix, the suffix and the middle
WIDTH = 3
TEXT, MARKS = 0, 1
#: For each form the parts in their order: 0 is the prefix, 1 the middle, 2 the suffix.
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
MARK_OF = {0: 0, 2: 3, 1: 6}  # where the sentinel of a part begins


def unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where units begin: a unit is a run of ASCII letters, or any other single character."""
    letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    begins = (data & 0xC0) != 0x80
    begins[1:] &= ~(letter[1:] & letter[:-1])
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[edges] = True
    return np.flatnonzero(begins)


def holds_sentinel(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which texts contain the text of a sentinel."""
    at = np.flatnonzero((data[:-2] == ord("<")) & (data[2:] == ord(">")) & np.isin(data[1:-1], np.frombuffer(b"PSM", np.uint8))) if len(data) > 2 else np.zeros(0, np.int64)
    text = np.searchsorted(offsets, at, "right") - 1
    out = np.zeros(len(offsets) - 1, bool)
    out[text[at + WIDTH <= offsets[text + 1]]] = True
    return out


def cut(piece: tuple[int, int, int], first: int, second: int) -> list[tuple[int, int, int]]:
    """Split one descriptor at two places of its buffer."""
    buffer, start, end = piece
    return [(buffer, start, first), (buffer, first, second), (buffer, second, end)]


def arrange(parts: list[tuple[int, int, int]], form: str) -> list[tuple[int, int, int]]:
    """The parts in the order of a form, each behind its sentinel."""
    return [d for p in ORDERS[form] for d in ((MARKS, MARK_OF[p], MARK_OF[p] + WIDTH), parts[p])]


def parts_of(text: bytes, start: int, end: int, form: str) -> list[tuple[int, int, int]]:
    """Descriptors of the original text in a finished one, by the inverse of its form's order."""
    order = ORDERS[form]
    marks = [text.index(SENTINELS[MARK_OF[p]:MARK_OF[p] + WIDTH], start, end) for p in order]
    found = [(TEXT, m + WIDTH, to) for m, to in zip(marks, [*marks[1:], end])]
    return [found[order.index(p)] for p in range(3)]


def stream(pieces: list[tuple[int, int, int]], buffers: list[memoryview]) -> tuple[bytes, str]:
    """The bytes that the descriptors stand for and their SHA-256."""
    views = [buffers[b][start:end] for b, start, end in pieces]
    digest = hashlib.sha256()
    for v in views:
        digest.update(v)
    return b"".join(views), digest.hexdigest()


def draws(row_id: str, seed: int) -> Column:
    """Four numbers below 2**32 that depend on the row's id and the seed alone."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col(row_id).cast("string")), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])


def fill_in_middle(docs: DataFrame, row_id: str = "doc_id", text: str = "text", seed: int = 1, rate: int = 90, suffix_first: int = 20,
                   keep: list[str] | None = None) -> DataFrame:
    """Cut every text at two units and move its middle to the end.

    Adds ``n_units``, ``form``, ``prefix_chars`` and ``middle_chars``, ``infill_text`` and its
    ``infill_sha256``. Of a hundred texts about ``rate`` are rearranged, of those ``suffix_first`` in a
    hundred as "spm" (suffix, prefix, middle), the others as "psm". The rest is "plain" and stays as it
    is, with null lengths; so do empty and null texts (as empty ones) and texts that contain a sentinel.
    The cuts depend on ``row_id`` and ``seed`` only: repeated ids with equal texts get equal cuts, and
    null ids share one draw. Columns with the name of a new one are replaced; each row is kept.
    """
    keep = docs.columns if keep is None else keep
    rows = docs.select(*keep, F.coalesce(F.col(text), F.lit("")).alias("__text"), draws(row_id, seed).alias("__draws"))

    def run(batch: pa.RecordBatch) -> list:
        data, offsets = flat(batch.column("__text"))
        buffers = [memoryview(np.ascontiguousarray(data)), memoryview(SENTINELS)]
        starts = unit_starts(data, offsets)
        bounds = np.searchsorted(starts, offsets)
        chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        n = np.diff(bounds)
        h = batch.column("__draws").flatten().to_numpy().reshape(-1, 4)
        plain = (n == 0) | holds_sentinel(data, offsets) | (h[:, 2] % 100 >= rate)
        ends = np.append(starts, len(data))
        cuts = np.sort(h[:, :2] % (n + 1)[:, None], 1) + bounds[:-1, None]
        cuts = np.minimum(ends[cuts], offsets[1:, None])
        forms = np.where(plain, "plain", np.where(h[:, 3] % 100 < suffix_first, "spm", "psm"))
        out = []
        for form, start, end, (first, second) in zip(forms.tolist(), offsets[:-1].tolist(), offsets[1:].tolist(), cuts.tolist()):
            piece = (TEXT, start, end)
            out.append(stream([piece] if form == "plain" else arrange(cut(piece, first, second), form), buffers))
        lengths = [pa.array(chars[b] - chars[a], mask=plain) for a, b in ((offsets[:-1], cuts[:, 0]), (cuts[:, 0], cuts[:, 1]))]
        return [n, forms, *lengths, pa.array([t for t, _ in out], pa.binary()), [d for _, d in out]]

    return derive_rows(rows, "__text", run, "n_units long, form string, prefix_chars long, middle_chars long, infill_text string, infill_sha256 string", keep, ["__draws"])


def restore_texts(docs: DataFrame, infill_text: str = "infill_text", form: str = "form", keep: list[str] | None = None) -> DataFrame:
    """Add ``restored_text`` and its ``restored_sha256``: the text before ``fill_in_middle``, from its
    result and form alone. A null text is an empty one; a null form counts as plain."""
    keep = docs.columns if keep is None else keep

    def run(batch: pa.RecordBatch) -> list:
        data, offsets = flat(batch.column(infill_text))
        whole = data.tobytes()
        out = [stream(parts_of(whole, start, end, f) if f in ORDERS else [(TEXT, start, end)], [memoryview(whole)])
               for f, start, end in zip(batch.column(form).to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist())]
        return [pa.array([t for t, _ in out], pa.binary()), [d for _, d in out]]

    return derive_rows(docs, infill_text, run, "restored_text string, restored_sha256 string", keep, [form])

"""A text's quality by the labels of its nearest neighbours in a latent-semantic space.

A text becomes counts of hashed terms: letter triples, the shapes that letters, digits and marks
form, and words that repeat the word before them. Terms are weighted by how few texts of the corpus
hold them. Truncated singular value decomposition of the labelled examples gives a space of few
dimensions. The examples' vectors there are broadcast; each text is compared with all of them in
blocks of a matrix product, and its nearest ones vote with a weight that follows their similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.llm.words import LOWER, derive, flat, mix, slices, words
from tableprep.session import new_run_dir
from tableprep.sources.tables import write_table

TERMS = 4096
TEXTS = 512  # texts whose counts are held at once
SHAPES = np.arange(256, dtype=np.uint8)
SHAPES[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = ord("a")
SHAPES[ord("A"):ord("Z") + 1] = ord("A")
SHAPES[ord("0"):ord("9") + 1] = ord("0")


def grams(symbols: np.ndarray, text: np.ndarray, size: int, kind: int) -> np.ndarray:
    """The cell (text, hashed term) of each run of ``size`` symbols within a text."""
    n = max(len(symbols) - size + 1, 0)
    code = np.full(n, kind, np.uint64)
    for i in range(size):
        code = (code << np.uint64(8)) | symbols[i:i + n]
    inside = text[:n] == text[size - 1:size - 1 + n]
    return text[:n][inside] * TERMS + (mix(code[inside]) >> np.uint64(52)).astype(np.int64)


def term_counts(texts: pa.Array):
    """Successive blocks of texts as dense counts of their terms."""
    for at in range(0, len(texts), TEXTS):
        part = texts.slice(at, TEXTS)
        data, offsets = flat(part)
        text = np.repeat(np.arange(len(part)), np.diff(offsets))
        shape = SHAPES[data]
        new = np.ones(len(data), bool)
        new[1:] = (shape[1:] != shape[:-1]) | (text[1:] != text[:-1])
        codes, _, bounds = words(part, lower=True)
        of_word = np.repeat(np.arange(len(part)), np.diff(bounds))
        again = np.flatnonzero((codes[1:] == codes[:-1]) & (of_word[1:] == of_word[:-1]))
        cells = np.concatenate([grams(LOWER[data], text, 3, 1), grams(shape[new], text[new], 2, 2), grams(shape[new], text[new], 4, 3), of_word[again] * TERMS])
        yield np.bincount(cells, minlength=len(part) * TERMS).reshape(len(part), TERMS)


@dataclass
class Neighbours:
    """What tasks need to score texts: its size follows the number of examples and terms only."""

    weights: np.ndarray  # of each term
    space: np.ndarray  # term, dimension
    examples: np.ndarray  # example, dimension
    labels: np.ndarray
    nearest: int

    def project(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors in the latent space; a text without terms stays zero."""
        vectors = (np.sqrt(counts) * self.weights).astype(np.float32) @ self.space
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)

    def score(self, texts: pa.Array) -> np.ndarray:
        out = []
        for counts in term_counts(texts):
            cosine = self.project(counts) @ self.examples.T
            near = np.argpartition(-cosine, self.nearest - 1, 1)[:, :self.nearest] if cosine.shape[1] > self.nearest else np.tile(np.arange(cosine.shape[1]), (len(cosine), 1))
            weight = np.maximum(np.take_along_axis(cosine, near, 1), 0).astype(float) ** 8  # of two neighbours the closer one counts clearly more
            total = weight.sum(1)
            vote = (weight * self.labels[near]).sum(1) / np.maximum(total, 1e-300)
            out.append(np.where(total > 0, vote, self.labels.mean() if len(self.labels) else 0.5))
        return np.clip(np.concatenate([*out, np.zeros(0)]), 0, 1)


def latent_space(rows: np.ndarray, size: int, rounds: int = 6) -> np.ndarray:
    """The leading right singular vectors of ``rows``, by subspace iteration."""
    size = min(size, *rows.shape)
    basis = np.random.default_rng(0).standard_normal((rows.shape[1], min(size + 16, *rows.shape))).astype(np.float32)
    for _ in range(rounds):
        basis = np.linalg.qr(rows.T @ (rows @ np.linalg.qr(basis)[0]))[0]
    _, _, turned = np.linalg.svd(rows @ basis, full_matrices=False)
    return (basis @ turned.T[:, :size]).astype(np.float32)


def text_frequencies(docs: DataFrame, text: str) -> tuple[np.ndarray, int]:
    """In how many texts each term occurs, over all texts, and the number of texts."""
    def run(batches):
        total = np.zeros(TERMS + 1, np.int64)
        for batch in slices(batches, text):
            for counts in term_counts(batch.column(text)):
                total[:-1] += (counts > 0).sum(0)
                total[-1] += len(counts)
        yield pa.RecordBatch.from_pydict({"term": np.arange(TERMS + 1), "n": total})

    found = np.zeros(TERMS + 1, np.int64)
    for r in docs.select(text).mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        found[r.term] = r.n
    return found[:-1], int(found[-1])


def fit_neighbours(docs: DataFrame, labels: DataFrame, row_id: str = "doc_id", text: str = "text", label: str = "quality", examples: int = 4000,
                   dimensions: int = 64, nearest: int = 9, run_dir: str | None = None) -> Neighbours:
    """Learn from the texts of ``docs`` that ``labels`` (``row_id``, a label from 0 to 1) names; term weights come from all of ``docs``.

    At most ``examples`` distinct texts are used, those with the smallest hash; equal texts are one example
    with their mean label. Rows without an id, text or label teach nothing. Only ids and hashes are shuffled.
    """
    run = new_run_dir(docs.sparkSession, "neighbours", run_dir)
    frequency, size = text_frequencies(docs, text)
    named = docs.where(F.col(text).isNotNull()).select(F.col(row_id).alias("row_id"), F.sha2(text, 256).alias("same"))
    known = named.join(labels.where(F.col(label).isNotNull()).select(F.col(row_id).alias("row_id"), F.col(label).cast("double").alias("label")), "row_id")
    chosen = known.groupBy("same").agg(F.min("row_id").alias("first_id"), F.avg("label").alias("label")).orderBy("same").limit(examples)
    chosen = write_table(chosen, f"{run}/chosen")  # a bounded table, so it can be broadcast
    texts = docs.select(F.col(row_id).alias("first_id"), F.col(text).alias("text")).join(F.broadcast(chosen), "first_id")
    texts = texts.where(F.sha2("text", 256) == F.col("same")).dropDuplicates(["same"])

    def sparse(texts: pa.Array) -> list:
        rows = [(np.flatnonzero(c), c) for counts in term_counts(texts) for c in counts]
        return [pa.array([at.astype(np.int32) for at, _ in rows], pa.list_(pa.int32())), pa.array([c[at].astype(np.int32) for at, c in rows], pa.list_(pa.int32()))]

    found = derive(texts, "text", sparse, "terms array<int>, counts array<int>", ["same", "label"]).toPandas().sort_values("same")
    counts = np.zeros((len(found), TERMS), np.float32)
    for row, at, n in zip(counts, found["terms"], found["counts"]):
        row[at] = n
    model = Neighbours(np.log((size + 1) / (frequency + 1)) + 0.1, np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), found["label"].to_numpy(float), nearest)
    if len(found):
        rows = (np.sqrt(counts) * model.weights).astype(np.float32)
        model.space = latent_space(rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12), dimensions)
        model.examples = model.project(counts)
    return model


def score_quality(docs: DataFrame, model: Neighbours, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``quality_score``, from 0 to 1, to every row by its whole text.

    Null and empty texts, and all texts if there is no example, have no neighbour: they get the
    examples' mean label, or 0.5 without any. Equal texts get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return derive(docs, text, lambda texts: [shared.value.score(texts)], "quality_score double", keep)

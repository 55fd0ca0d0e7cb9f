"""The context-mixing model against a version that works bit by bit, and what it learns of word order."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tableprep.llm import compression


def test_code_is_complete():
    code = compression.PrefixCode(np.random.default_rng(0).integers(0, 10 ** 6, 256))
    assert sum(2.0 ** -n for n in code.length if n) == pytest.approx(1)
    assert (code.length == 0).sum() == 5  # white space but the space, which no text's spelling holds


def bit_by_bit(model: compression.Model, text: str) -> float:
    """The log10 probability of a text, one bit after another."""
    spelled = "".join(f"{w} " for w in text.split()) + " "
    stream, total = np.frombuffer(b"\n" * compression.PAD + spelled.encode(), np.uint8), 0.0
    for at in range(compression.PAD, len(stream)):
        hashed = compression.contexts(stream[:at + 1])[:, at]  # the byte itself and later ones are unknown
        assert (hashed == compression.contexts(np.append(stream[:at], 65).astype(np.uint8))[:, at]).all()
        for i in range(model.code.first[stream[at]], model.code.first[stream[at]] + model.code.length[stream[at]]):
            x = sum(float(v[(int(h) ^ int(model.code.salt[i])) % len(v)]) for v, h in zip(model.votes, hashed))
            x = (x + float(model.refined[min(max(math.floor(4 * x + 32.5), 0), 64)])) / 2
            total -= math.log10(1 + math.exp(-x if model.code.bit[i] else x))
    return total


def test_scores_equal_the_slow_version():
    rng = np.random.default_rng(1)
    code = compression.PrefixCode(np.bincount(np.frombuffer(b"the theatre is on the other side ", np.uint8), minlength=256))
    model = compression.Model(code, rng.normal(size=(compression.PREDICTORS, 1 << 14)).astype(np.float32), np.linspace(-6, 6, compression.STEPS).astype(np.float32))
    texts = ["", "the other theatre", "the", "é 日本 " + "x" * 90, "on on on", "z"]
    stream, bounds, _ = compression.spell(pa.array(texts))
    assert model.log10(stream, bounds) == pytest.approx([bit_by_bit(model, t) for t in texts], rel=1e-4)


def test_word_order_matters_and_repeated_rows_agree(spark):
    # Made-up sentences: each word has only two that may follow it.
    rnd, words = random.Random(2), [f"w{chr(97 + i)}{chr(97 + i * 7 % 26)}" for i in range(26)]
    texts = []
    for _ in range(600):
        at, text = rnd.randrange(26), []
        for _ in range(40):
            text.append(words[at])
            at = (at * 3 + rnd.randint(1, 2)) % 26
        texts.append(text)
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(1000 + i, " ".join(rnd.sample(t, len(t)))) for i, t in enumerate(texts[:50])] + [(2000, " ".join(texts[0]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in compression.score_texts(docs, (F.col("doc_id") < 50) | (F.col("doc_id") >= 1000)).collect()}
    assert all(got[i].score > got[1000 + i].score + 10 for i in range(50))
    assert all(got[i].base_score == pytest.approx(got[1000 + i].base_score) for i in range(50))
    assert got[2000].score == pytest.approx(got[0].score)


def test_every_training_text_teaches_the_weights(spark):
    code = compression.PrefixCode(np.ones(256, int))
    for text in ("one two three", "four five six", "seven eight nine"):  # each alone is a training set
        docs = spark.createDataFrame([(text, False)], "__text string, __held_out boolean")
        learned = compression.learn_mixer(docs, code, compression.count_contexts(docs, code, 1 << 14))
        assert (learned.weights != compression.Mixer().weights).any()


def test_a_stretch_counts_each_of_its_bits():
    code = compression.PrefixCode(np.bincount(np.frombuffer(b"the theatre is on the other side ", np.uint8), minlength=256))
    stream, bounds, _ = compression.spell(pa.array(["the other theatre", "on on \x01 on", ""]))
    size = 1 << 16
    ways, expected = np.zeros((compression.PREDICTORS, size), int), np.zeros((2, compression.PREDICTORS, size), int)
    for *_, way in compression.stretches(code, stream, bounds, size, with_way=True):
        for row, w in zip(ways, way):
            row += np.bincount(w, minlength=size)
    for at, hashed in enumerate(compression.contexts(stream).T):
        for i in range(code.first[stream[at]], code.first[stream[at]] + code.length[stream[at]]):
            expected[code.bit[i], np.arange(compression.PREDICTORS), (hashed ^ code.salt[i]) % size] += 1
    found = np.array([compression.by_slot(row) for row in ways]).swapaxes(0, 1)
    assert (found[1] == expected[1]).all()
    assert (found[0] >= expected[0]).all()  # bits that a short code lacks count as zeros
    assert found[0].sum() - expected[0].sum() <= compression.PREDICTORS * 3


def test_small_tables_score_alike(spark):
    docs = spark.createDataFrame([(f"the {a} theatre is {b} the other side", False) for a in ("old", "new") for b in ("on", "by")], "__text string, __held_out boolean")
    model = compression.fit_model(docs)
    assert model.votes.itemsize == 2
    exact = compression.Model(model.code, model.votes.astype(np.float32) * np.float32(model.unit), model.refined)
    stream, bounds, _ = compression.spell(pa.array(["the new theatre", "", "another side"]))
    assert model.log10(stream, bounds) == pytest.approx(exact.log10(stream, bounds), rel=1e-5)

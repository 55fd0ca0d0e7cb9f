"""Quality by nearest neighbours: held-out accuracy, and the search against a plain one."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tableprep.llm import neighbours


def made_up(rnd: random.Random, good: bool) -> str:
    """Sentences of made-up words, or the same words shouted, set between marks or repeated."""
    words = ["".join(rnd.choices(["th", "er", "on", "an", "re", "at", "en"], k=rnd.randint(1, 4))) for _ in range(rnd.randint(20, 200))]
    if good:
        return " ".join(words).capitalize() + "."
    return rnd.choice([lambda: "!! ".join(words).upper(), lambda: " | ".join(words), lambda: " ".join(w for w in words for _ in range(9))])()


def test_held_out_texts_get_their_label(spark):
    rnd = random.Random(3)
    rows = [(i, made_up(rnd, i % 4 > 0), int(i % 4 > 0)) for i in range(800)]
    docs = spark.createDataFrame([*rows, (900, None, 1), (901, "", None), (902, "Erthon anre.", None)], "doc_id long, text string, quality int").repartition(3)
    model = neighbours.fit_neighbours(docs, docs.where("doc_id % 5 > 0"), examples=400)
    assert len(model.labels) == 400
    got = {r.doc_id: r for r in neighbours.score_quality(docs, model).collect()}
    held_out = [(label, got[i].quality_score) for i, _, label in rows if i % 5 == 0]
    assert np.mean([(score >= 0.3) == label for label, score in held_out]) > 0.97
    assert got[900].quality_score == got[901].quality_score == pytest.approx(model.labels.mean())
    assert all(0 <= r.quality_score <= 1 for r in got.values())


def test_votes_equal_a_search_one_by_one(spark):
    rnd = random.Random(4)
    texts = [made_up(rnd, i % 2 > 0) for i in range(60)]
    docs = spark.createDataFrame([(i, t, i % 2) for i, t in enumerate(texts)], "doc_id long, text string, quality int")
    model = neighbours.fit_neighbours(docs, docs.where("doc_id < 40"), nearest=3)
    scores = model.score(pa.array(texts))
    for text, score in zip(texts, scores):
        (counts,) = neighbours.term_counts(pa.array([text]))
        near = sorted(((float(model.project(counts)[0] @ e), label) for e, label in zip(model.examples, model.labels)), key=lambda x: -x[0])[:3]
        assert score == pytest.approx(sum(c ** 8 * label for c, label in near) / sum(c ** 8 for c, _ in near), abs=1e-3)


def test_copies_are_one_example_and_no_example_is_needed(spark):
    docs = spark.createDataFrame([(1, "same text", 0), (2, "same text", 1), (3, "same text", 1), (3, "same text", 1), (4, "other", None), (None, "lost", 0)],
                                 "doc_id long, text string, quality int")
    model = neighbours.fit_neighbours(docs, docs)
    assert model.labels.tolist() == [5 / 6]  # the repeated id meets its label twice for each row
    assert neighbours.score_quality(docs, model).where("text = 'same text'").first().quality_score == pytest.approx(5 / 6)
    nothing = docs.limit(0)
    assert {r.quality_score for r in neighbours.score_quality(docs, neighbours.fit_neighbours(docs, nothing)).collect()} == {0.5}
    assert neighbours.score_quality(nothing, neighbours.fit_neighbours(nothing, nothing)).count() == 0

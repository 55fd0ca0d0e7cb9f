"""Document quality by weak supervision: rules vote or abstain, and their accuracies are estimated.

Each rule looks at one trait of a text and votes for good, for bad, or not at all. No labels are
needed: expectation-maximisation finds how often each rule is right from how the rules agree over
the whole corpus, and each document gets the posterior probability that it is good. The corpus
enters as counts of vote patterns, of which there are at most three to the number of rules.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.llm.words import SPACE, binaries, derive, encode, flat, mix, word_spans
from tableprep.session import new_run_dir
from tableprep.sources.tables import write_table

#: Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = """
the of and to in is that it was for on with as at by this are be or from
der die das und ist in den von zu mit sich des auf nicht ein eine im dem es auch
le la les de des et est un une du dans que qui en il ne pas par sur au
el los las y que de un una en es por con para su del se no lo al
""".split()

#: (trait, good below or above this, bad beyond that); values between the two abstain.
RULES = [
    ("symbols_per_word", 0.02, 0.1),
    ("marks_in_a_row_per_word", 0.02, 0.1),
    ("upper_share", 0.1, 0.3),
    ("function_word_share", 0.05, 0.015),
    ("repeat_share", 0.1, 0.3),
    ("dup_line_share", 0.1, 0.3),
    ("word_length_off_5", 1.2, 2.5),
    ("letter_share", 0.78, 0.7),
    ("bare_mark_share", 0.01, 0.05),
]
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def table(characters: str) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(characters.encode())] = True
    return out


SYMBOL = table("#*$%&|<>")
UPPER = table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
LETTER = table("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
LETTER[0xC3:] = True  # the first byte of any character from U+00C0 on
MARK = table("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
BEGINS = (np.arange(256) < 0x80) | (np.arange(256) >= 0xC0)


def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between successive bounds."""
    at = np.flatnonzero(flags)
    return np.diff(np.searchsorted(at, bounds))


def in_repeats(codes: np.ndarray, bounds: np.ndarray, window: int = 3) -> np.ndarray:
    """Which words lie in a window of ``window`` words that occurs twice or more in its text."""
    covered = np.zeros(len(codes), bool)
    n = len(codes) - window + 1
    if n < 2:
        return covered
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    key = mix(text[:n])
    for i in range(window):
        key = mix(key + codes[i:n + i].astype(np.uint64))
    whole = np.flatnonzero(text[:n] == text[window - 1:])
    key = key[whole]
    ordered = np.sort(key)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if len(twice):
        found = twice[np.minimum(np.searchsorted(twice, key), len(twice) - 1)] == key
        for i in range(window):
            covered[whole[found] + i] = True
    return covered


def duplicate_lines(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(lines with a word, those of them that equal an earlier line) of each text."""
    feed = data == 0x0A
    edges = np.unique(np.concatenate([offsets, np.flatnonzero(feed) + 1]))  # a line begins at each, the last ends the data
    line_text = np.searchsorted(offsets, edges[:-1], "right") - 1
    codes, distinct = encode(binaries(data[~feed], edges - np.searchsorted(np.flatnonzero(feed), edges)))
    worded = per_text(inside, edges) > 0
    key = line_text[worded] * max(len(distinct), 1) + codes[worded]
    lines = np.bincount(line_text[worded], minlength=len(offsets) - 1)
    return lines, lines - np.bincount(np.unique(key) // max(len(distinct), 1), minlength=len(offsets) - 1)


def traits(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = flat(texts)
    inside, lengths, bounds = word_spans(data, offsets)
    codes, distinct = encode(binaries(data[inside], np.concatenate([[0], np.cumsum(lengths)])))
    frequent = set(FUNCTION_WORDS)
    is_function = np.array([w.decode().strip(".,;:").lower() in frequent if len(w) < 8 else False for w in distinct.to_pylist()], bool)
    bare = np.array([not any(map(str.isalnum, w.decode())) if len(w) < 8 else False for w in distinct.to_pylist()], bool)
    lines, dup_lines = duplicate_lines(data, offsets, inside)
    begins, mark = BEGINS[data], MARK[data]
    in_a_row = np.zeros(len(data), bool)
    in_a_row[1:] = mark[1:] & mark[:-1]
    t = {"n_words": np.diff(bounds), "word_chars": per_text(begins & inside, offsets), "n_symbols": per_text(SYMBOL[data], offsets),
         "n_dup_lines": dup_lines, "n_repeat_words": per_text(in_repeats(codes, bounds), bounds)}
    words, letters = np.maximum(t["n_words"], 1), per_text(LETTER[data], offsets)
    return t | {
        "symbols_per_word": t["n_symbols"] / words, "marks_in_a_row_per_word": per_text(in_a_row, offsets) / words,
        "upper_share": per_text(UPPER[data], offsets) / np.maximum(letters, 1),
        "function_word_share": per_text(is_function[codes] if len(codes) else codes, bounds) / words,
        "bare_mark_share": per_text(bare[codes] if len(codes) else codes, bounds) / words,
        "repeat_share": t["n_repeat_words"] / words, "dup_line_share": dup_lines / np.maximum(lines, 1),
        "word_length_off_5": np.abs(t["word_chars"] / words - 5), "letter_share": letters / np.maximum(per_text(begins, offsets), 1)}


def votes(t: dict[str, np.ndarray]) -> list[list[int]]:
    """1 for good, -1 for bad, 0 for an abstention, by rule; a text without words has no votes."""
    out = []
    for name, good, bad in RULES:
        x, sign = t[name], 1 if good < bad else -1
        out.append(np.where(t["n_words"] == 0, 0, np.where(sign * x <= sign * good, 1, np.where(sign * x >= sign * bad, -1, 0))))
    return np.stack(out, 1).tolist()


def rate(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the counts in ``COUNTS`` and ``votes``, one for each of ``RULES``. Null texts have no words."""
    def run(texts: pa.Array) -> list:
        t = traits(texts)
        return [*(t[c] for c in COUNTS), votes(t)]

    return derive(docs, text, run, ", ".join(f"{c} long" for c in COUNTS) + ", votes array<int>", keep)


class RuleModel(NamedTuple):
    """In log odds of good: the share of good texts, and what each rule's good and bad vote adds."""
    prior: float
    good: list[float]
    bad: list[float]


def fit_rules(patterns: list[tuple[list[int], int]], rules: int, turns: int = 500) -> RuleModel:
    """Estimate the rules' accuracies from counted vote patterns by expectation-maximisation.

    Each rule has two: how often its vote is right on good texts, and on bad ones. At the start a
    text counts as bad if two rules or more say so. A good vote never speaks for bad, nor a bad vote
    for good, so the classes can't change places. A rule that never votes adds next to nothing.
    """
    if not patterns:
        return RuleModel(0.0, [0.0] * rules, [0.0] * rules)
    v, n = np.array([p for p, _ in patterns]), np.array([c for _, c in patterns], float)
    up, down = (v > 0).astype(float), (v < 0).astype(float)
    good = np.where(down.sum(1) >= 2, 0.05, 0.95)
    for _ in range(turns):
        g, b = n * good, n * (1 - good)
        right_good = (g @ up + 2) / (g @ (up + down) + 3)
        right_bad = (b @ down + 2) / (b @ (up + down) + 3)
        add = np.maximum(np.log(right_good / (1 - right_bad)), 0)
        take = np.minimum(np.log((1 - right_good) / right_bad), 0)
        share = (g.sum() + 1) / (n.sum() + 2)
        prior = float(np.log(share / (1 - share)))
        new = 1 / (1 + np.exp(-(up @ add + down @ take + prior)))
        done = np.abs(new - good).max() < 1e-7
        good = new
        if done:
            break
    return RuleModel(prior, add.tolist(), take.tolist())


def posterior(model: RuleModel, votes: str = "votes") -> Column:
    odds = F.lit(model.prior)
    for i, (good, bad) in enumerate(zip(model.good, model.bad)):
        vote = F.col(votes)[i]
        odds = odds + F.when(vote > 0, good).when(vote < 0, bad).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def assess_quality(docs: DataFrame, text: str = "text", keep: list[str] | None = None, min_words: int = 50, least: float = 0.5) -> DataFrame:
    """Add the counts in ``COUNTS``, ``votes``, ``base_failed``, ``quality`` (the posterior
    probability that the text is good) and ``kept``.

    A text fails outright with fewer than ``min_words`` words, or when more than half of its words
    lie in repeated three-word windows; any other is kept when ``quality`` is at least ``least``.
    Null and empty texts fail. Equal texts get equal results, and no row is dropped.
    """
    rated = rate(docs, text, keep)
    if text in rated.columns:
        counted = rate(docs, text, [])
    else:  # without the texts the figures are small: they are written rather than worked out twice
        counted = rated = write_table(rated, f"{new_run_dir(docs.sparkSession, 'quality')}/figures")
    patterns = counted.groupBy("votes").count().collect()
    model = fit_rules([(list(r[0]), r[1]) for r in patterns], len(RULES))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rated = rated.withColumn("base_failed", failed).withColumn("quality", posterior(model))
    return rated.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least))

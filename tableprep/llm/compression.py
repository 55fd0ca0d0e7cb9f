"""Compression scores of texts: online logistic context mixing of hashed-context bit predictors.

A text is its words, each followed by a space, and one more space as its end. Every byte is spelled
bit by bit in a prefix code, so that frequent bytes take few bits. For each bit several predictors look
up how often it was one or zero under their context: the last two or four bytes, the word so
far, and the word so far behind the word before it. Contexts of bytes run across spaces.

The code's tree has eight branches at a node, chosen by three bits whose counts share a stretch of eight
slots, so that one look into a predictor's table serves all three.

The predictions are added in the logistic domain with weights gated by how often a context was seen.
An adaptive map then refines the sum by the errors that such sums had before. Weights and map learn
online. The result is a distribution over all texts; its total is a text's score.

Counting and scoring are passes over the texts within map tasks. Only counts leave them: context
tables, which tasks add up on their own first, and each word's number of occurrences, which the plain
word-frequency score beside the model's needs.
"""

from __future__ import annotations

import heapq
import uuid
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tableprep.llm.words import LOWER, SPACE, binaries, encode, flat, mix, slices, word_spans
from tableprep.session import new_run_dir
from tableprep.sources.tables import write_table

BYTE_ORDERS = (2, 4)  # four bytes at most, as a context is hashed from 32 bits
PREDICTORS = len(BYTE_ORDERS) + 2
PAD = max(BYTE_ORDERS)  # marks before each text, so that no context reaches into another one; they are no part of its spelling
MARK = 0x0A
GATES = 12
STEPS = 65  # steps of the adaptive map, four for each unit of log odds
MIDDLE = np.float32(STEPS // 2 + 0.5)
LEVELS = 21  # steps of a gate's log odds from which the weights learn; with its gate, such a step fits a byte
CHUNK = 8_192  # bytes scored at once; their arrays stay in the processor's cache
RUN = 65_536  # bytes of whole texts whose contexts are found at once
UNIT = 1 / 512  # of the votes, which are whole numbers
MOST_VOTE = 15.9  # four of them fit 16 bits
PART = 1 << 16
BLOCK_BYTES = 6_000_000  # of texts scored at once; a task needs some thirty times as much memory
END = b" "  # no word holds a space, so it ends each word, and alone it ends the text


def spell(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, tuple]:
    """(bytes, bounds, words): the padded spelling of text i is ``bytes[bounds[i]:bounds[i + 1]]``."""
    data, offsets = flat(texts)
    inside, lengths, word_bounds = word_spans(data, offsets)
    letters = LOWER[data[inside]]
    text_of = np.repeat(np.arange(len(texts)), np.diff(word_bounds))
    ends = np.concatenate([[0], np.cumsum(lengths)])
    bounds = ends[word_bounds] + word_bounds + np.arange(len(texts) + 1) * (PAD + 1)
    letter = np.ones(bounds[-1], bool)
    out = np.full(bounds[-1], END[0], np.uint8)
    letter[ends[1:] + np.arange(len(lengths)) + text_of * (PAD + 1) + PAD] = False  # the space behind each word
    letter[bounds[1:] - 1] = False
    marks = bounds[:-1, None] + np.arange(PAD)
    letter[marks], out[marks] = False, MARK
    out[letter] = letters
    return out, bounds, (letters, ends, word_bounds)


def contexts(stream: np.ndarray) -> np.ndarray:
    """A 32-bit hash of each predictor's context before each byte."""
    n, out = len(stream), np.zeros((PREDICTORS, len(stream)), np.uint32)
    before = np.ndarray(n - PAD, "<u4", np.ascontiguousarray(stream), strides=(1,))  # the four bytes before each byte, the last one highest
    for i, order in enumerate(BYTE_ORDERS):
        out[i, PAD:] = ((before >> np.uint32(32 - 8 * order)) + np.uint32(order)) * np.uint32(0x9E3779B1)
    at = np.arange(n, dtype=np.int32)
    start = np.zeros(n, np.int32)  # where the word at each byte, or the word before a space, begins
    np.maximum.accumulate(SPACE.take(stream[:-1], mode="clip") * at[1:], out=start[1:])
    part = WORD_PARTS.take(np.minimum(at - start, 63) << 8 | stream, mode="clip")
    total = np.concatenate([np.zeros(1, np.uint32), np.cumsum(part, dtype=np.uint32)])
    so_far = total[:-1] - total.take(start, mode="clip")
    out[-2] = so_far * np.uint32(0x85EBCA6B) + np.uint32(1)
    out[-1] = (so_far + so_far.take(start - 1, mode="clip") * np.uint32(0x27D4EB2F)) * np.uint32(0xC2B2AE35) + np.uint32(2)
    out ^= out >> np.uint32(15)
    return out & np.uint32(0xFFFFFFF8)  # where a stretch of eight slots begins


WORD_PARTS = (mix(np.arange(1, 64 * 256 + 1)) >> np.uint64(32)).astype(np.uint32)


def branches(n: int) -> list[tuple[int, ...]]:
    """The bits that choose each of up to eight branches: three, or fewer where there are fewer branches."""
    return [()] if n == 1 else [(side, *rest) for side, m in enumerate((n // 2, n - n // 2)) for rest in branches(m)]


class PrefixCode:
    """The bits that spell each byte, by Huffman's method with eight branches at a node.

    Each step down the tree has a stretch of eight slots, one for each of the node's seven decisions. Its bits, the first
    one lowest, are the way out of the stretch; where a node has fewer branches, missing bits count as zeros.
    """

    def __init__(self, counts: np.ndarray):
        heap = [(int(n) + 1, b, (b,)) for b, n in enumerate(counts) if b == END[0] or not SPACE[b]]
        heapq.heapify(heap)
        steps: list[list] = [[] for _ in counts]
        while len(heap) > 1:
            node = len(heap)
            found = [heapq.heappop(heap) for _ in range(2 + (node - 2) % 7)]
            for (_, _, below), bits in zip(found, branches(len(found))):
                for b in below:
                    steps[b].insert(0, (node, bits))
            heapq.heappush(heap, (sum(n for n, _, _ in found), 256 + node, sum((below for _, _, below in found), ())))
        self.steps = np.array([len(s) for s in steps])
        self.first_step = np.cumsum(self.steps) - self.steps
        flat_steps = [step for s in steps for step in s]
        self.way = np.array([sum(bit << i for i, bit in enumerate(bits)) for _, bits in flat_steps], np.uint32)
        self.stretch = (mix(np.array([node for node, _ in flat_steps])) >> np.uint64(32)).astype(np.uint32) & np.uint32(0xFFFFFFF8)
        level = np.arange(3)
        self.slot = (1 << level)[:, None] + (self.way & ((1 << level) - 1)[:, None])  # of each bit, within the stretch
        there = level[:, None] < np.array([len(bits) for _, bits in flat_steps])
        self.against = np.where(self.way >> level[:, None] & 1, -0.5, 0.5).astype(np.float32) * there  # half of two log odds, signed to speak against the bit
        self.missing = np.bincount(np.repeat(np.arange(256), self.steps), (~there).sum(axis=0), 256) * np.log(2)
        # The same by bit, for reading a code bit after bit
        self.length = np.array([sum(len(bits) for _, bits in s) for s in steps])
        self.first = np.cumsum(self.length) - self.length
        self.bit = np.array([bit for _, bits in flat_steps for bit in bits], np.uint8)
        self.salt = (self.stretch | self.slot.astype(np.uint32)).T[there.T]


def stretches(code: PrefixCode, stream: np.ndarray, bounds: np.ndarray, size: int, with_way: bool = False):
    """For each chunk of the texts: (where it begins, the bytes that each step down the code's tree belongs to, the step's
    place in the code, each predictor's stretch).

    ``with_way`` gives eight times the stretch plus the way out of it, to count all its bits at once.
    """
    salts, mask, shift = code.stretch, np.uint32(size - 1), np.uint32(0 if with_way else 3)
    salts = ((salts | code.way if with_way else salts) & mask) >> shift
    steps = np.where(np.arange(256) == MARK, 0, code.steps).astype(np.uint8)
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + RUN, "right")) - 1)
        texts = stream[bounds[first]:bounds[last]]
        hashed = (contexts(texts) & mask) >> shift
        for at in range(0, len(texts), CHUNK):
            part = texts[at:at + CHUNK]
            left = steps.take(part, mode="clip")  # none for the marks before texts, which aren't spelled
            level = [np.flatnonzero(left > done) for done in range(left.max())]
            byte = np.concatenate(level)
            place = code.first_step.take(part, mode="clip").take(byte, mode="clip")
            place += np.repeat(np.arange(len(level)), [len(x) for x in level])
            found = hashed[:, at:at + CHUNK].take(byte, axis=1, mode="clip")
            found ^= salts.take(place, mode="clip")
            yield bounds[first] + at, byte, place, found
        first = last


def by_slot(ways: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(zeros, ones) of each slot, from how often each way out of its stretch was taken."""
    ways = ways.reshape(-1, 8).astype(np.float32)
    zeros, ones = np.zeros_like(ways), np.zeros_like(ways)
    for n in (4, 2, 1):
        zeros[:, n:2 * n], ones[:, n:2 * n] = ways[:, :n], ways[:, n:]
        ways = ways[:, :n] + ways[:, n:]
    return zeros.ravel(), ones.ravel()


@dataclass
class Mixer:
    """Weights of each predictor by its gate, and the adaptive map from the steps of their sum to log odds."""

    weights: np.ndarray = field(default_factory=lambda: np.full((PREDICTORS, GATES), 0.3))
    refined: np.ndarray = field(default_factory=lambda: (np.arange(STEPS) - STEPS // 2) / 4.0)

    def learn(self, seen: np.ndarray, bit: np.ndarray, rate: float = 0.02) -> None:
        """Predict a run of bits from each predictor's ``levels``, then move the weights and the map against the errors."""
        votes = (self.weights[:, :, None] * ODDS).reshape(PREDICTORS, -1).astype(np.float32)
        x = sum(v.take(s, mode="clip") for v, s in zip(votes, seen))
        error = bit - 1 / (1 + np.exp(-x))
        for w, s in zip(self.weights, seen):
            n, off = (found.reshape(ODDS.shape) for found in tally(s, error, ODDS.size))
            w += rate * (off * ODDS).sum(axis=1) / np.sqrt(np.maximum(n.sum(axis=1), 1))
        n, ones = tally(step_of(x), bit, STEPS)
        self.refined += (ones - n / (1 + np.exp(-self.refined))) / (n + 20)


def tally(places: np.ndarray, amounts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(how often each place occurs, the sum of its amounts), in one pass for fewer than 500,000 amounts from -1 to 1."""
    both = np.bincount(places, amounts.astype(float) + 2 ** 20, size)
    n = np.rint(both / 2 ** 20)
    return n, both - n * 2 ** 20


def step_of(x: np.ndarray) -> np.ndarray:
    return np.clip(4 * x + MIDDLE, 0, STEPS - 1).astype(np.intp)


def evidence(zeros: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(log odds of a one, gate) for counts of zeros and ones."""
    return np.log((ones + np.float32(0.05)) / (zeros + np.float32(0.05))), np.minimum(np.log2(zeros + ones + 1).astype(np.intp), GATES - 1)


MOST_ODDS = np.log((2.0 ** np.arange(1, GATES + 1) - 2 + 0.05) / 0.05)  # of a gate's counts
MOST_ODDS[-1] = 16
ODDS = MOST_ODDS[:, None] * np.linspace(-1, 1, LEVELS)


def levels(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The place in ``ODDS`` that is nearest to the evidence of these counts."""
    odds, gates = evidence(zeros, ones)
    half = LEVELS // 2
    level = np.rint(odds * (half / np.maximum(MOST_ODDS, 1)).astype(np.float32)[gates])
    return (gates * LEVELS + half + np.clip(level, -half, half).astype(np.intp)).astype(np.uint8)


@dataclass
class Model:
    """What tasks need to score texts. ``votes`` holds each predictor's weighted log odds by slot."""

    code: PrefixCode
    votes: np.ndarray
    refined: np.ndarray
    unit: float = 1.0  # of the votes

    def log10(self, stream: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The logarithm of the probability of each text, to base 10."""
        total = np.zeros(len(bounds) - 1)
        tables = self.votes.reshape(PREDICTORS, -1, 8)
        for at, byte, place, stretch in stretches(self.code, stream, bounds, self.votes.shape[1]):
            votes = tables[0].take(stretch[0], axis=0, mode="clip")  # no stretch is out of range; to clip is faster than to check
            for table, s in zip(tables[1:], stretch[1:]):
                votes += table.take(s, axis=0, mode="clip")
            x = votes.ravel().take(self.code.slot.take(place, axis=1, mode="clip") + np.arange(0, votes.size, 8), mode="clip") * np.float32(self.unit)
            x = (x + self.refined.take((4 * x + MIDDLE).astype(np.intp), mode="clip")) * self.code.against.take(place, axis=1, mode="clip")
            cost = np.bincount(byte, np.log(1 + np.exp(x)).sum(axis=0))
            cost -= self.code.missing.take(stream[at:at + len(cost)], mode="clip")
            first, last = np.searchsorted(bounds, at, "right") - 1, np.searchsorted(bounds, at + len(cost))
            total[first:last] += np.diff(np.append(0, cost.cumsum())[np.clip(bounds[first:last + 1] - at, 0, len(cost))])
        return -total / np.log(10)


def count_bytes(docs: DataFrame) -> np.ndarray:
    """How often each byte occurs in all training texts, any white space as a space and capitals as small letters."""
    def run(batches):
        total = np.zeros(256, np.int64)
        for b in slices(batches, "__text"):
            total += np.bincount(flat(b.column("__text"))[0], minlength=256)
        yield pa.RecordBatch.from_pydict({"byte": np.arange(256), "n": total})

    counts = np.zeros(256, np.int64)
    for r in docs.where("not __held_out").select("__text").mapInArrow(run, "byte long, n long").groupBy("byte").agg(F.sum("n").alias("n")).collect():
        counts[END[0] if SPACE[r.byte] else LOWER[r.byte]] += r.n
    return counts


def table_size(n_bytes: int) -> int:
    """Slots of a predictor: they grow with the square root of the corpus, up to 8 M (16 MB in a task)."""
    return 1 << int(np.clip((np.log2(n_bytes + 1) + 14) / 2, 15, 23))


def add_up(total: np.ndarray, waiting: list[list[np.ndarray]]) -> None:
    """Count what waits for each predictor at once, as each count goes over its whole table."""
    for row, found in zip(total, zip(*waiting)):
        np.add(row, np.bincount(np.concatenate(found), minlength=len(row)), out=row, casting="unsafe")
    waiting.clear()


def count_contexts(docs: DataFrame, code: PrefixCode, size: int) -> np.ndarray:
    """How often all training texts take each way out of each predictor's stretches, added up in parts of the tables."""
    cells = PREDICTORS * size
    part = min(PART, cells)

    def run(batches):
        total = np.zeros((PREDICTORS, size), np.int32)
        for b in slices(batches, "__text"):
            waiting: list[list] = []
            for *_, way in stretches(code, *spell(b.column("__text"))[:2], size, with_way=True):
                waiting.append(way)
                if len(waiting) == 128:
                    add_up(total, waiting)
            add_up(total, waiting)
        for i, piece in enumerate(total.reshape(-1, part)):
            if piece.any():
                body = pa.compress(np.ascontiguousarray(piece.view(np.uint8).reshape(-1, 4).T), "zstd", asbytes=True)
                yield pa.RecordBatch.from_pydict({"part": pa.array([i], pa.int32()), "counts": pa.array([body], pa.binary())})

    def opened(body: bytes) -> np.ndarray:
        return np.ascontiguousarray(np.frombuffer(pa.decompress(body, part * 4, "zstd", asbytes=True), np.uint8).reshape(4, -1).T).view(np.uint32).ravel()

    def add(group: pa.Table) -> pa.Table:
        total = np.zeros(part, np.int64)
        for c in group["counts"]:
            total += opened(c.as_py())
        total = np.minimum(total, 2 ** 32 - 1).astype(np.uint32)
        return pa.table({"part": group["part"][:1], "counts": pa.array([pa.compress(np.ascontiguousarray(total.view(np.uint8).reshape(-1, 4).T), "zstd", asbytes=True)], pa.binary())})

    counts = np.zeros((cells // part, part), np.uint32)
    shape = "part int, counts binary"
    for r in docs.where("not __held_out").select("__text").mapInArrow(run, shape).groupBy("part").applyInArrow(add, shape).toLocalIterator():
        counts[r["part"]] = opened(r["counts"])
    return counts.reshape(PREDICTORS, size)


def without_itself(counts: np.ndarray) -> np.ndarray:
    """What a stretch's counts say of the bits on each way out of it, which is one of those counted: ``levels`` of three bits, a byte each."""
    out = np.zeros((*counts.shape, 4), np.uint8)
    way = np.arange(8)
    for table, n in zip(out, counts):
        for at in range(0, len(n), PART):
            zeros, ones = (x.reshape(-1, 8) for x in by_slot(n[at:at + PART]))
            for i in range(3):
                slot, bit = (1 << i) + way % (1 << i), way >> i & 1
                table[at:at + PART, i] = levels(np.maximum(zeros[:, slot] - (1 - bit), 0).ravel(), np.maximum(ones[:, slot] - bit, 0).ravel())
    return out.view(np.uint32)[..., 0]


def learn_mixer(docs: DataFrame, code: PrefixCode, counts: np.ndarray) -> Mixer:
    """One online pass over all training texts; the tasks' results are averaged by their bits.

    The weights learn from log odds rounded to ``LEVELS`` steps for each gate; texts are scored with exact counts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(without_itself(counts))

    def run(batches):
        mixer, bits = Mixer(), 0
        tables = shared.value
        truth = (code.way >> np.arange(3)[:, None] & 1).astype(np.float32)
        for b in slices(batches, "__text"):
            for _, _, place, way in stretches(code, *spell(b.column("__text"))[:2], tables.shape[1], with_way=True):
                seen = np.empty((PREDICTORS, 3, len(place)), np.uint8)
                for table, w, out in zip(tables, way, seen):
                    out[:] = table.take(w, mode="clip").view(np.uint8).reshape(-1, 4)[:, :3].T
                mixer.learn(seen.reshape(PREDICTORS, -1), truth.take(place, axis=1, mode="clip").ravel())
                bits += 3 * len(place)
        if bits:
            yield pa.RecordBatch.from_pydict({"bits": [bits], "learned": [np.concatenate([mixer.weights.ravel(), mixer.refined])]})

    found = docs.where("not __held_out").select("__text").mapInArrow(run, "bits long, learned array<double>").select(
        "bits", F.posexplode("learned").alias("i", "x"))
    mixer = Mixer()
    rows = found.groupBy("i").agg((F.sum(F.col("x") * F.col("bits")) / F.sum("bits")).alias("x")).orderBy("i").toPandas()
    shared.destroy()
    if len(rows):
        weights, refined = np.split(rows["x"].to_numpy(), [mixer.weights.size])
        mixer = Mixer(weights.reshape(mixer.weights.shape), refined)
    return mixer


def fit_model(docs: DataFrame) -> Model:
    """The model of all texts in ``__text`` that aren't ``__held_out``."""
    seen = count_bytes(docs)
    code, size = PrefixCode(seen), table_size(int(seen.sum()))
    counts = count_contexts(docs, code, size)
    mixer = learn_mixer(docs, code, counts)
    votes = np.empty(counts.shape, np.int16)  # small tables stay in the processor's cache
    for vote, weights, n in zip(votes, mixer.weights, counts):
        for at in range(0, size, PART):
            odds, gates = evidence(*by_slot(n[at:at + PART]))
            vote[at:at + PART] = np.rint(np.clip(weights[gates] * odds, -MOST_VOTE, MOST_VOTE) / UNIT)
    return Model(code, votes, mixer.refined.astype(np.float32), UNIT)


def score_blocks(docs: DataFrame, model: Model, keep: list[str]) -> DataFrame:
    """Rows of two kinds: texts with their score and their distinct words as codes with counts, and each
    block's distinct words with their number in training texts. Text order plays no part in the latter."""
    keep_schema = [docs.schema[c] for c in keep]
    schema = StructType([*keep_schema, *StructType.fromDDL("__block long, n_tokens long, score double, __bytes long, __codes binary, __times binary, __word binary, __code int, __n long")])
    for f in schema:
        f.nullable = True
    shared, kinds = docs.sparkSession.sparkContext.broadcast(model), [to_arrow_type(f.dataType) for f in schema]

    def rows(kept: pa.RecordBatch | None, size: int, **columns) -> pa.RecordBatch:
        """The given columns, those to keep from ``kept``, and nulls."""
        given = [columns[f.name] if f.name in columns else kept.column(f.name) if kept and f.name in keep else pa.nulls(size) for f in schema]
        return pa.RecordBatch.from_arrays([(x if isinstance(x, pa.Array) else pa.array(x)).cast(kind) for x, kind in zip(given, kinds)], names=schema.names)

    def run(batches):
        for b in slices(batches, "__text", BLOCK_BYTES):
            stream, bounds, (letters, ends, word_bounds) = spell(b.column("__text"))
            score = shared.value.log10(stream, bounds)
            del stream  # before the words need memory
            codes, distinct = encode(binaries(letters, ends))
            del letters, ends
            size, n = len(b), len(distinct)
            held_out = b.column("__held_out").to_numpy(zero_copy_only=False).astype(bool)
            text_of = np.repeat(np.arange(size), np.diff(word_bounds))
            learned = np.bincount(codes[~held_out[text_of]], minlength=n)
            rank = np.empty(n, np.int64)
            rank[np.argsort(-np.bincount(codes, minlength=n), kind="stable")] = np.arange(n)  # frequent words get small codes
            key, times = np.unique(text_of * n + rank[codes], return_counts=True)
            cut = np.searchsorted(key, np.arange(size + 1) * n)
            word = key - np.repeat(np.arange(size) * n, np.diff(cut))
            step = np.diff(word, prepend=0)
            begins = cut[:-1][cut[:-1] < cut[1:]]
            step[begins] = word[begins]
            block, n_bytes = uuid.uuid4().int >> 65, pc.fill_null(pc.binary_length(b.column("__text")), 0)
            yield rows(b, size, __block=[block] * size, n_tokens=np.diff(word_bounds) + 1, score=score, __bytes=n_bytes, __codes=varied(step, cut), __times=varied(times, cut))
            words = pa.concat_arrays([distinct.cast(pa.binary()), pa.array([END], pa.binary())])
            yield rows(None, n + 1, __block=[block] * (n + 1), __word=words, __code=np.append(rank, n), __n=np.append(learned, (~held_out).sum()))

    return docs.mapInArrow(run, schema)


def varied(values: np.ndarray, cut: np.ndarray) -> pa.Array:
    """Each text's numbers as bytes of seven bits, the lowest first; the eighth bit says that more follow."""
    most = (int(values.max(initial=0)).bit_length() + 6) // 7 or 1
    size = np.ones(len(values), np.int64)
    for k in range(1, most):
        size += values >= 1 << 7 * k
    first = np.cumsum(size) - size
    out = np.zeros(size.sum(), np.uint8)
    for k in range(most):
        some = size > k
        out[first[some] + k] = (values[some] >> 7 * k & 127) | ((size[some] > k + 1) << 7)
    return binaries(out, np.append(first, len(out))[cut]).cast(pa.binary())


def unvaried(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(numbers, bounds) of what ``varied`` wrote."""
    data, offsets = flat(column)
    last = data < 128
    number = np.cumsum(last) - last
    first = np.concatenate([[0], np.flatnonzero(last) + 1])
    place = np.arange(len(data)) - first[number]
    values = np.bincount(number, (data & 127).astype(float) * 2.0 ** (7 * place), int(last.sum())).astype(np.int64)
    return values, np.concatenate([[0], np.cumsum(last)])[offsets]


def score_texts(docs: DataFrame, held_out: Column, text: str = "text", keep: list[str] | None = None, run_dir: str | None = None) -> DataFrame:
    """Score every whole text; those with ``held_out`` teach the model nothing.

    Adds ``n_tokens`` (words and the end), ``n_known`` (of those, seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by word counts plus one), ``score`` (log10 probability by the
    model) and ``bits_per_byte``. ASCII capitals count as small letters, and any white space as one space.
    A null or empty text is its end alone, with null bits per byte. Repeated rows are scored alike, and no
    row is dropped; a null ``held_out`` counts as false.

    Counts and mixing weights learn from all training texts. Context tables grow with the corpus until a
    predictor has 8 M slots; beyond, more contexts share a slot.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "compression", run_dir)
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")]
    docs = docs.select(*keep, F.col(text).alias("__text"), F.coalesce(held_out, F.lit(False)).alias("__held_out"))
    blocks = write_table(score_blocks(docs, fit_model(docs), keep), f"{run}/blocks")
    found = blocks.where("__word is not null").select(F.col("__word").alias("word"), "__block", "__code", "__n")
    vocabulary = write_table(found.groupBy("word").agg(F.sum("__n").alias("n")), f"{run}/vocabulary")
    total, known = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    figures = found.select("word", "__block", "__code").join(vocabulary.withColumnRenamed("n", "__n"), "word").drop("word")
    both = blocks.where("__word is null").drop("__word", "__code", "__n").unionByName(figures, allowMissingColumns=True)
    schema = StructType([*(blocks.schema[c] for c in keep), *StructType.fromDDL(
        "n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double")])

    def finish(block: pa.Table) -> pa.Table:
        entries, texts = block.filter(pc.is_valid(block["__code"])), block.filter(pc.is_null(block["__code"]))
        n = np.zeros(len(entries), np.int64)
        n[entries["__code"].to_numpy()] = entries["__n"].to_numpy()
        step, cut = unvaried(texts["__codes"])
        times, _ = unvaried(texts["__times"])
        code = np.concatenate([[0], np.cumsum(step)])
        code = code[1:] - np.repeat(code[cut[:-1]], np.diff(cut))  # codes were written as steps from one to the next
        text_of = np.repeat(np.arange(len(texts)), np.diff(cut))
        base = np.log10((n + 1) / (total + known + 1))
        sums = [np.bincount(text_of, times * x[code], len(texts)) + x[-1] for x in (n > 0, base)]  # the text's end is the last entry
        size, score = texts["__bytes"].to_numpy().astype(float), texts["score"].to_numpy()
        bits = pa.array(-score * np.log2(10) / np.maximum(size, 1), mask=size == 0)
        return pa.table([*(texts[c] for c in keep), texts["n_tokens"], pa.array(sums[0].astype(np.int64)), pa.array(np.full(len(texts), total)),
                         pa.array(sums[1]), texts["score"], bits], names=schema.names)

    return both.groupBy("__block").applyInArrow(finish, schema)

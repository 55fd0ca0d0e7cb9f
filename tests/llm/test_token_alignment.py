"""Token alignment against a comparison of every pair of tokens."""

import os
import random
from collections import Counter

import pyarrow as pa
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tableprep.llm import alignment, tokens

VOCABULARY, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
# Made-up parts of texts: white space of many kinds, marks that pieces join with a carriage return, and strings of special tokens.
PARTS = ["a", "B", " ", "  ", "\n", "\t", "\r\n", ";\r", " {\r", "é", "ß", "1", "'s", "<|endoftext|>", "<|", "<s>", "日本", "!!", "\x85", "😀", " the", "ering", "À", "\x00", "　", "\xa0"]


def brute_force(texts: dict[int, str | None]) -> dict[int, tuple]:
    """For each text: both numbers of tokens, the groups as text and all links."""
    whole, model, letters = Tokenizer.from_file(VOCABULARY), sentencepiece.SentencePieceProcessor(model_file=PIECES), tokens.byte_letters()
    whole.encode_special_tokens = True
    a_bytes = {i: bytes(letters[c] for c in t) for t, i in whole.get_vocab().items() if set(t) <= set(letters)}

    def b_bytes(i):
        piece = model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()

    def spans(ids, spelled):
        at, out = 0, []
        for i in ids:
            out.append((at, at + len(spelled(i)), i))
            at = out[-1][1]
        return out

    found = {}
    for key, text in texts.items():
        a, b = (spans(whole.encode(" " + text, add_special_tokens=False).ids, a_bytes.get), spans(model.encode(text), b_bytes)) if text else ([], [])
        if b"".join(b_bytes(i) for *_, i in b) != (" " + text).encode() if text else True:
            found[key] = (0, 0, [], [])
            continue
        ends = [0, *sorted({e for _, e, _ in a} & {e for _, e, _ in b})]
        groups = ["|".join(",".join(str(i) for _, e, i in side if s < e <= t) for side in (a, b)) for s, t in zip(ends, ends[1:])]
        found[key] = (len(a), len(b), groups, [(i, j) for s, e, i in a for t, f, j in b if max(s, t) < min(e, f)])
    return found


def test_links_and_counts_match_brute_force(spark):
    rnd = random.Random(1)
    texts = {0: None, 1: "", 2: " ", 3: "   ", 4: "\n", 5: "a▁b", 6: "word " * 3000, 7: "word " * 3000} | {i: "".join(rnd.choices(PARTS, k=rnd.randint(0, 30))) for i in range(8, 600)}
    expected = brute_force(texts)
    met = Counter(link for *_, links in expected.values() for link in links)
    most = Counter()
    for (_, b), n in met.items():
        most[b] = max(most[b], n)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id long, text string, n_links string").repartition(3)
    got = {r.doc_id: r for r in alignment.token_groups(alignment.align_tokens(docs, VOCABULARY, PIECES), VOCABULARY, PIECES).withColumn("sum", F.sha2("token_groups", 256)).collect()}
    assert len(got) == len(texts)
    for i, (n_a, n_b, groups, links) in expected.items():
        r = got[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (n_a, n_b, len(groups), len(links))
        assert (r.n_best, r.count_sum) == (sum(met[x] == most[x[1]] for x in links), sum(met[x] for x in links))
        assert r.token_groups == ";".join(groups) and r.groups_sha256 == (r["sum"] if groups else "")


def test_tables_without_tokens(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_tokens(empty, VOCABULARY, PIECES).count() == 0
    nulls = spark.createDataFrame([(1, None), (1, None), (None, "")], empty.schema)
    assert [(r.n_a, r.count_sum, r.groups_sha256) for r in alignment.align_tokens(nulls, VOCABULARY, PIECES).collect()] == [(0, 0, "")] * 3


def test_white_space_at_the_end_of_a_text_keeps_its_tokens():
    texts = ["a\n", "b\n c", "d \n", "\n e", "f  ", "  g", "\n", " h"]
    ids, bounds = tokens.byte_level_tokens(VOCABULARY)(pa.array(texts))
    whole = Tokenizer.from_file(VOCABULARY)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [whole.encode(t, add_special_tokens=False).ids for t in texts]

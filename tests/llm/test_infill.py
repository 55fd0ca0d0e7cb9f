"""Fill-in-the-middle texts against a plain rearrangement of strings, and restored again."""

import hashlib
import random
import re
from collections import Counter

from tableprep.llm import infill


def rearranged(row_id, text: str) -> tuple:
    units, digest = re.findall(r"[A-Za-z]+|[^A-Za-z]", text), hashlib.sha256(f"1:{row_id}".encode()).hexdigest()
    n, h = len(units), [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_rearranged_and_restored(spark):
    # Made-up texts with whole and broken sentinels.
    rnd, parts = random.Random(1), ["a", "B", " ", "é", "<", "P>", "日", "😀", "1", "\n", "word", "<S", ">", "\x00"]
    texts = [None, "", "<P>", "<", "P>", "x" * 100_000, "y z " * 50_000, *("".join(rnd.choices(parts, k=rnd.randint(0, 30))) for _ in range(1500))]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, form string")
    forms = Counter()
    for r in infill.restore_texts(infill.fill_in_middle(docs)).collect():
        text = r.text or ""
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.infill_text) == rearranged(r.doc_id, text)
        assert r.restored_text == text
        assert (r.infill_sha256, r.restored_sha256) == tuple(hashlib.sha256(t.encode()).hexdigest() for t in (r.infill_text, text))
        forms[r.form] += 1
    assert forms.total() == len(texts) and min(forms.values()) > 20 and len(forms) == 3


def test_null_and_repeated_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "one two three"), (None, "one two three"), (7, "a b"), (7, "a b")], "doc_id long, text string")
    found = [tuple(r) for r in infill.fill_in_middle(docs).collect()]
    assert len(found) == 4 and len(set(found)) == 2
    assert infill.restore_texts(infill.fill_in_middle(docs.limit(0))).count() == 0

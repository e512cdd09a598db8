"""The filter audit against a plain count, on documents made up for the test."""

import random
import re
from itertools import permutations

import numpy as np
import pyarrow as pa

from candlewick.llm import filter_audit as audit
from candlewick.llm import text as tx


def _fails(text, repeated):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    checks = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
              "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
              "E": repeated}
    return {name for name, fails in checks.items() if fails}


def _expected(docs, labels):
    """Every order applied document by document."""
    rows = {}
    failed = [_fails(t, any(i is not None and j is not None and j < i and (t or "") == (u or "") for j, u, _ in docs))
              for i, t, _ in docs]
    parts = {s or "" for _, _, s in docs}
    total = {(p, f): 0 for p in parts for f in "ABCDE"}
    for part in parts:
        own = [(i, f) for (i, _, s), f in zip(docs, failed) if (s or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, f in enumerate(order, 1):
                removed = [d for d in left if f in d[1]]
                redundant = sum(f in d[1] for d in own) - len(removed)
                left = [d for d in left if f not in d[1]]
                total[part, f] += len(removed)
                rows[part, order, step] = [len(left), len(removed), redundant, sum(d[1] == {f} for d in own),
                                           sum(labels.get(d[0], (0, 0))[0] == 1 for d in removed),
                                           sum(labels.get(d[0], (0, 0))[1] == 1 for d in removed)]
    return {k: (*v, total[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


def _documents():
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdeéß漢", k=rng.randint(1, 12))) for _ in range(900)]
    texts = [None, "", " \n\t", "A", "x" * 3000, "é" * 100, "one & two"]
    for k in range(60):
        words = rng.choices(vocabulary[:rng.choice([40, 900])], k=rng.randint(150, 400))
        if k % 3 == 0:
            words[5] = rng.choice(["#tag", "a|b", "LOUD" * 40])
        texts.append(rng.choice([" ", "  ", "\r\n"]).join(words))
    texts += texts[:20]
    docs = [(k * 7 % 101, t, rng.choice(["web", "books", "", None])) for k, t in enumerate(texts)]
    return docs + [docs[9], (None, docs[9][1], "web"), (None, None, None)]


def test_counts_equal_every_order_applied_in_turn(spark):
    docs = _documents()
    labels = {k: (k % 2, int(k % 5 == 0)) for k in range(0, 101, 3)} | {1: (None, None)}
    got = audit.audit_filters(
        spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, source string, failed int, id string"),
        spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")).collect()
    want = _expected(docs, labels)
    assert len(got) == len(want) == 3 * 600
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == want


def test_no_documents_give_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert audit.audit_filters(none, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_words_are_told_apart_by_their_bytes(monkeypatch):
    """Also if all hashes are equal, for words of any length and pieces cut inside them."""
    monkeypatch.setattr(audit, "_PIECE_BYTES", 7)
    monkeypatch.setattr(audit._Spans, "hashes", lambda self: np.zeros(len(self.sizes), np.uint64))
    long = "w" * 100
    texts = ["a b a", long + "x " + long + "y " + long + "x", None, "a", "ab\x0bab\x00 ab"]
    data, offsets = tx.utf8(pa.array(texts))
    _, starts, ends = audit.read_texts(data, offsets)
    rows = np.searchsorted(offsets, starts, "right") - 1
    assert [bytes(data[a:b]).decode() for a, b in zip(starts, ends)] == [
        w for t in texts for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")]
    found = audit.distinct_words(data, starts, ends, rows)
    assert np.bincount(rows[found], minlength=5).tolist() == [2, 2, 0, 1, 2]

"""Removal of repeated passages against a plain search, on texts made up for the test."""

import random
import re
from collections import Counter

import pytest

from candlewick.llm import repeats

SCHEMA = "doc_id long, text string, key string, plain int"


def _plain(texts, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[k:k + window]) for w in words for k in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {k + i for k in range(len(w) - window + 1) if seen[tuple(w[k:k + window])] > 1 for i in range(window)}
        out.append((len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return out


def _texts(rng, window):
    def fresh(n):
        return ["".join(rng.choices("abcdé", k=rng.randint(3, 9))) for _ in range(n)]

    base, passage = fresh(8 * window), fresh(2 * window)
    texts = [None, "", " \t\n", "one", " ".join(["same"] * 6 * window), " ".join(["a", "b"] * 3 * window)]
    for k in range(60):
        kind = k % 6
        if kind == 0:  # a near copy: some words changed, left out or put in
            copy = list(base)
            for _ in range(rng.randint(0, 6)):
                at = rng.randrange(len(copy))
                copy[at:at + rng.randint(0, 1)] = fresh(rng.randint(0, 1))
            texts.append(" ".join(copy))
        elif kind == 1:  # a shared passage, whole or cut near the window's length
            a = rng.randint(0, window)
            texts.append("\r\n".join(fresh(window) + passage[a:a + rng.randint(window - 1, window + 2)] + fresh(5)))
        elif kind == 2:  # the passage twice
            texts.append("  ".join(passage[:window + 1] + fresh(3) + passage[:window]))
        elif kind == 3:  # few different words
            texts.append(" ".join(rng.choices(["x", "y"], k=3 * window)))
        else:
            texts.append(" ".join(fresh(rng.randint(1, 4 * window))))
    return texts + texts[-4:] + [texts[6].upper()]


@pytest.mark.parametrize("window", [1, 2, 5, 12, 35])
def test_removed_words_equal_plain_search(spark, window):
    texts = _texts(random.Random(window), window)
    rows = [(k, t, "own", 1) for k, t in enumerate(texts)]
    got = repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA), window).collect()
    assert [tuple(r[1:]) for r in sorted(got)] == _plain(texts, window)


def test_repeated_rows_and_missing_ids(spark):
    text = " ".join(f"w{k}" for k in range(40))
    rows = [(1, text, None, None), (1, text, None, None), (None, "x " + text, None, None), (1, "short", None, None)]
    got = repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.n_words, r.n_removed, r.kept) for r in got) == [(1, 0, "short"), (40, 40, ""), (40, 40, ""), (41, 40, "x")]
    assert repeats.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_copies_are_decided_by_their_paths():
    """Nodes of equal texts have one context each, so no window is left open."""
    import numpy as np
    import pyarrow as pa

    text = " ".join(f"w{k}" for k in range(500))
    paths = repeats.Paths(pa.array([text, "short", text]), 35)
    half = len(paths.nodes) // 2
    assert (paths.contexts()[:half] == paths.contexts()[half:]).all()
    assert paths.on_repeated_path(np.ones(2 * half, bool)).all()

"""Document operators on small tables made up for these tests, odd rows included."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from candlewick.llm import language_id, leaks, mixing, near_copies, quality, sharding
from candlewick.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, shard string"


def words(rng, n, alphabet="abcdefgh"):
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(n)]


def docs(spark, texts, langs=None, sources=None):
    rows = [(k, t, (langs or [None] * len(texts))[k], (sources or [None] * len(texts))[k], "own")
            for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not found:
        return frozenset()
    return frozenset(tuple(found[k:k + 5]) for k in range(max(len(found) - 4, 1)))


def groups_by_brute_force(texts, percent=85):
    sets, label = [shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    return label


@pytest.fixture(scope="module")
def copied_texts():
    rng = random.Random(3)
    texts = [None, "", "  \n", "One two", "one TWO", "one two three", " ".join(words(rng, 30000))]
    base = words(rng, 200)
    for _ in range(150):  # one group whose members are at all distances from each other
        copy = list(base)
        for _ in range(rng.randint(0, 9)):
            copy[rng.randrange(len(copy))] = "".join(rng.choices("xyz", k=8))
        texts.append(" ".join(copy))
    texts += [" ".join(words(rng, 80)) for _ in range(20)]
    return texts + texts[-5:]


def test_near_copies_equal_brute_force(spark, copied_texts, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_ROWS", 16)
    rows = near_copies.near_copies(docs(spark, copied_texts)).orderBy("doc_id").collect()
    assert [r.component_id for r in rows] == groups_by_brute_force(copied_texts)
    assert [r.n_shingles for r in rows] == [len(shingles(t)) for t in copied_texts]
    assert all(r.kept == (r.component_id == r.doc_id) for r in rows)


def test_corpus_drops_near_copies_from_80_percent(spark, copied_texts, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_ROWS", 16)
    base = words(random.Random(9), 200)
    copy = [*base[:180], *words(random.Random(10), 20, "xyz")]  # shares 176 of 216 shingles, 81%
    texts = [*copied_texts, " ".join(base), " ".join(copy)]
    groups = groups_by_brute_force(texts, 80)
    assert groups[-1] == groups[-2] == len(texts) - 2
    kept = corpus_pipeline.copies(spark, docs(spark, texts), "")
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups))


def test_near_copies_keep_columns_and_odd_rows(spark):
    text = "a b c d e f g"
    rows = spark.createDataFrame([(None, text, "", "", ""), (7, text, "", "", ""), (7, text, "", "", ""),
                                  (9, text, "", "", "")], SCHEMA)
    found = near_copies.without_near_copies(rows)
    assert found.columns == rows.columns
    assert sorted(r.doc_id or 0 for r in found.collect()) == [0, 7, 7]
    assert near_copies.near_copies(rows.limit(0)).count() == 0


def test_components_reach_the_smallest_id(spark):
    links = [(k, k + 1) for k in range(10, 40)] + [(3, 40), (50, 51), (60, 60), (None, 1)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 3 for k in [3, *range(10, 41)]}, 50: 50, 51: 50}


def test_language_needs_no_id_or_label(spark):
    rng = random.Random(1)
    kinds = {"xa": "abcdef", "xb": "mnopqr"}
    labels = [rng.choice(sorted(kinds)) for _ in range(240)]
    texts = [" ".join(words(rng, rng.randint(5, 200), kinds[k])) for k in labels]
    model = language_id.train(docs(spark, texts[:160], labels[:160]))
    odd = [None, "", "12 34 !", "abc " * 50000]
    asked = docs(spark, texts[160:] + odd)
    rows = language_id.identify(asked, model).orderBy("doc_id").collect()
    assert np.mean([r.lang_pred == k for r, k in zip(rows, labels[160:])]) > 0.97
    assert [r.lang_pred for r in rows[-4:]] == ["und", "und", "und", "xa"]
    assert all(0 <= r.score <= 1 for r in rows)
    kept = language_id.in_known_language(asked, model)
    assert kept.columns == asked.columns and kept.where("doc_id >= 80").count() == 1
    assert {r.lang_pred for r in language_id.identify(asked, None).collect()} == {"und"}


def test_quality_finds_repeated_words(spark):
    rng = random.Random(2)
    label = [k % 3 > 0 for k in range(240)]
    texts = [" ".join(words(rng, 60)) if good else " ".join(w for w in words(rng, 6) for _ in range(10))
             for good in label]
    rows = docs(spark, texts).withColumn("quality", (F.col("doc_id") % 3 > 0).cast("int"))
    model = quality.train(rows.where("doc_id < 160"))
    found = quality.score(docs(spark, [*texts[160:], None, "", "x"]), model).orderBy("doc_id").collect()
    assert np.mean([r.predicted == good for r, good in zip(found, label[160:])]) > 0.97
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    assert quality.train(rows.limit(0)) is None


def edited(rng, item, share):
    item = list(item)
    for _ in range(int(share * len(item))):
        k = rng.randrange(len(item))
        item[k:k + 1] = rng.choice([["qq%d" % rng.randrange(999)], [item[k], "vv"], []])
    return item


def test_leaks_are_found_with_edits(spark):
    rng = random.Random(4)
    items = [words(rng, rng.randint(15, 60)) for _ in range(60)]
    texts, wanted = [], set()
    for k in range(200):
        text = words(rng, rng.randint(0, 300))
        if k % 2:
            at = rng.randint(0, len(text))
            text[at:at] = edited(rng, items[k % 60], 0.1)
            wanted.add((k, k % 60))
        texts.append(", ".join(text).upper())
    benchmark = spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)] + [(99, None), (98, "a b")],
                                      "item_id long, text string")
    asked = docs(spark, [*texts, None, ""])
    found = {(r.doc_id, r.item_id) for r in leaks.find_leaks(asked, benchmark).collect()}
    assert len(found & wanted) >= 0.97 * len(wanted) and not found - wanted
    clean = leaks.without_leaks(asked, benchmark)
    assert clean.columns == asked.columns and clean.count() == 202 - len(found)
    assert leaks.find_leaks(asked, benchmark.limit(0)).count() == 0


def test_short_items_count_only_on_their_own(spark):
    """Made-up answers: a word that other sentences use is no leak."""
    benchmark = spark.createDataFrame([(1, "Yes."), (2, "Paris"), (3, "What is the capital?"), (4, "好")], "item_id long, text string")
    asked = docs(spark, ["Well yes, I went to Paris in May.", "Is it open? Yes. Come in.", "Q: What is the capital?\nA: Paris",
                         "paris", "So what is the capital of all this?", "你好吗", "他说：好。", None, "", "Yes yes, and no."])
    assert {r.doc_id for r in leaks.without_leaks(asked, benchmark).collect()} == {0, 4, 5, 7, 8, 9}
    found = {(r.doc_id, r.item_id): r.in_passing for r in leaks.find_leaks(asked, benchmark).collect()}
    assert found == {(0, 1): True, (0, 2): True, (1, 1): False, (2, 2): False, (2, 3): False, (3, 2): False, (4, 3): True,
                     (5, 4): True, (6, 4): False, (9, 1): True}


def test_leaks_inside_a_longer_known_passage_are_found():
    rng = random.Random(8)
    long_items = [words(rng, 100) for _ in range(40)]
    items = long_items + [i[40:60] for i in long_items]
    index = leaks.BenchmarkIndex(list(range(80)), [" ".join(i) for i in items])
    quotes = [" ".join(words(rng, 30) + i[20:80] + words(rng, 30)) for i in long_items]
    assert [(row, item, edits) for row, item, edits, *_ in index.search(pa.array(quotes))] == [
        (k, 40 + k, 0) for k in range(40)]
    near = [" ".join(i[20:40] + edited(rng, i[40:60], 0.15) + i[60:80]) for i in long_items]
    assert len(index.search(pa.array(near))) >= 39


def test_short_items_and_scripts_without_spaces_are_found():
    items = ["What is the capital of France?", "法国的首都是哪里？", "日本で一番高い山は富士山ですか", "...", "Paris", "paris!"]
    index = leaks.BenchmarkIndex(list(range(6)), items)
    texts = ["Q: what is the capital of FRANCE - A: Lyon", "What is the capital of Spain?", "问题：法国的首都是哪里。巴黎",
             "では、日本で一番高い山は冨士山ですか。", "in Paris, Paris", None, "", "the capital"]
    assert index.search(pa.array(texts)) == [
        (0, 0, 0, 6, 1, False), (2, 1, 0, 8, 2, False), (3, 2, 1, 15, 2, False), (4, 4, 0, 1, 1, True), (4, 5, 0, 1, 1, True)]


def test_edit_distance_to_best_run():
    item, passage = np.array([1, 2, 3, 4]), np.array([9, 9, 1, 2, 7, 4, 9])
    assert leaks.edit_distance_within(item, passage) == 1
    assert leaks.edit_distance_within(item, passage[:0]) == 4


def test_mix_meets_targets(spark):
    rng = random.Random(5)
    texts = [" ".join(words(rng, rng.randint(1, 40))) for _ in range(600)] + [None, ""]
    sources = [rng.choice(["big"] * 8 + ["mid", None]) for _ in texts]
    rows = docs(spark, texts, sources=sources)
    plan, _ = mixing.source_plan(rows, mixing.cycled_weights(rows, (3, 1, 2)))
    targets = {r.source: r for r in plan.collect()}
    total = sum(len((t or "").split()) for t in texts)
    assert sum(r.target for r in targets.values()) == pytest.approx(1.5 * total)
    assert all(r.target <= 2 * r.source_size + 1e-6 for r in targets.values())
    mixed = mixing.mix(rows, mixing.cycled_weights(rows, (3, 1, 2)))
    assert mixed.columns == rows.columns
    taken = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(mixing.n_words("text")).alias("n")).collect()}
    for source, r in targets.items():
        assert abs(taken[source] - r.target) <= 40
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2
    assert mixing.mix(rows.limit(0), mixing.cycled_weights(rows, (1,))).count() == 0


def test_shards_are_even_and_keep_slots_when_growing(spark):
    rng = random.Random(6)
    texts = [" ".join(words(rng, rng.randint(1, 60))) for _ in range(2000)] + ["copy of a text"] * 1500 + [None, ""]
    rows = docs(spark, texts)
    records, first = sharding.shard(rows, 8)
    found = records.toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == len(texts) and len(sizes) == 8 and sizes.max() < 1.02 * sizes.min()
    assert all(sorted(g) == list(range(len(g))) for _, g in found.groupby("shard")["position"])
    _, grown = sharding.shard(rows, 9, first)
    moved = first.alias("a").join(grown.alias("b"), ["slot", "part"]).where("a.shard <> b.shard")
    assert grown.first().version == 2 and moved.agg(F.sum("b.bytes")).first()[0] < 0.2 * sizes.sum()
    placed = sharding.with_shard(rows, 8)
    assert placed.columns == rows.columns and placed.count() == len(texts)
    assert sharding.shard(rows.limit(0), 8)[0].count() == 0


def test_stored_slot_map_is_edited_from_run_to_run(spark, tmp_path):
    """More documents, then another shard, then one shard less: most bytes stay where they were."""
    rng = random.Random(12)
    rows = docs(spark, [" ".join(words(rng, rng.randint(1, 60))) for _ in range(3000)])
    maps = str(tmp_path / "maps")
    assert sharding.reshard(rows.limit(0), 8, maps).count() == 0
    before = None
    for version, (n, shards) in enumerate([(2800, 8), (3000, 8), (3000, 9), (3000, 8)], 1):
        found = sharding.reshard(rows.where(F.col("doc_id") < n), shards, maps).toPandas().set_index("id")
        sizes = found.groupby("shard")["size"].sum()
        assert len(found) == n and len(sizes) == shards and sizes.max() < 1.1 * sizes.min()
        assert spark.read.parquet(maps).agg(F.max("version")).first()[0] == version
        if before is not None:
            both = found.join(before, rsuffix="_before", how="inner")
            moved = both["size"][both["shard"] != both["shard_before"]].sum()
            assert moved < 0.2 * sizes.sum()
        before = found[["shard"]]


def test_very_long_labelled_texts_keep_the_sample_small(spark, monkeypatch):
    monkeypatch.setattr(quality, "BUCKETS_PER_DOCUMENT", 100)
    rng = random.Random(4)
    rows = pa.record_batch({"key": [1, 2], "label": [0, 1], "text": [" ".join(words(rng, 5000)), "a b"]})
    long, short = next(quality._counted(iter([rows]))).to_pylist()
    assert len(long["buckets"]) == 4 * 100 > len(short["buckets"]) > 0
    for r in (long, short):
        assert np.frombuffer(r["shares"], np.float32).sum() == pytest.approx(1, abs=1e-5)


def test_short_and_long_texts_hash_alike():
    """A text cut into pieces while hashing gives the same words as a short one."""
    from candlewick.llm import text as tx
    long = " ".join(["ab", "c"] * 600_000)
    hashes, _ = tx.word_hashes(*tx.utf8(pa.array([long])))
    few, at = tx.word_hashes(*tx.utf8(pa.array(["AB c", None, "ab"])))
    assert len(hashes) == 1_200_000 and set(hashes) == set(few) and list(at) == [0, 2, 2, 3]


def test_many_empty_texts_are_shared_out(spark):
    """They weigh little, but no shard or slot gets most of the rows."""
    rng = random.Random(3)
    rows = docs(spark, [""] * 900 + [" ".join(words(rng, 400)) for _ in range(100)])
    loads = sharding.slot_loads(sharding.keyed_records(rows, "doc_id", "text"), 4).collect()
    assert sum(r.n_rows for r in loads) == 1000 and max(r.n_rows for r in loads) < 300
    records, _ = sharding.shard(rows, 4)
    assert records.groupBy("shard").count().count() == 4


def test_large_group_is_copied_once_for_few_outsiders(spark):
    """Cells of one leader with 5,000 linked members and 3 others grow with the group, and hold every open pair."""
    rows = [(1, v, 0.9, 1 if v > 3 else v + 10_000) for v in range(1, 5004)]
    placed = spark.createDataFrame(rows, "leader long, vertex long, similarity double, component long")
    cells = near_copies._cells(placed).collect()
    assert len(cells) < 5000 + 3 * (2 + 5000 // near_copies.BLOCK_ROWS) + 1
    met = {}
    for r in cells:
        met.setdefault((r.kind, r.i, r.j), set()).add(r.vertex)
    for outsider in (1, 2, 3):
        assert set().union(*(v for v in met.values() if outsider in v)) == set(range(1, 5004))

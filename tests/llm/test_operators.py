"""Corpus operators against plain versions, on small texts that include odd rows.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from donorlake.llm import (decontamination, fingerprints, mixing, near_duplicates, personal_data, quality,
                           repeated_bytes, sharding, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, shard string"


def words(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdeéfghijk") for _ in range(draw.randint(2, 8))) for _ in range(count)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    texts = {i: " ".join(words(i, 120 + i)) for i in range(20)}
    shared = " ".join(words(99, 70))
    texts[20], texts[21] = texts[3], texts[3]
    edited = texts[5].split(" ")
    edited[40] = "other"
    texts[22] = " ".join(edited)
    texts[23] = f"{' '.join(words(50, 60))} {shared} {' '.join(words(51, 60))}"
    texts[24] = f"{' '.join(words(52, 30))} {shared} {' '.join(words(53, 90))}"
    texts |= {25: None, 26: "", 27: "one two", 28: "one two", 29: " \t\n", 30: " ".join(words(60, 20_000))}
    made = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"src{i % 3}", None, "kept", None)
            for i, t in texts.items()]
    return [*made, made[4], (None, texts[6], None, None, None, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_bytes_match_brute_force(docs, rows, empty):
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    seen = Counter(t[i:i + 200] for _, t in texts for i in range(len(t) - 199))
    expected = Counter()
    for doc_id, text in texts:
        gone = np.zeros(len(text), dtype=bool)
        for i in range(len(text) - 199):
            if seen[text[i:i + 200]] > 1:
                gone[i:i + 200] = True
        expected[doc_id, np.frombuffer(text, np.uint8)[~gone].tobytes(), len(text), int(gone.sum())] += 1
    for large in (repeated_bytes.LARGE, 1):
        found = repeated_bytes.without_repeats(docs, large).collect()
        assert Counter((r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed) for r in found) == expected
    assert repeated_bytes.without_repeats(empty).count() == 0


def test_near_duplicates_link_copies_and_edits_only(docs, rows, empty):
    found = near_duplicates.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    parts = {r.doc_id: r.component_id for r in found if r.doc_id is not None}
    assert parts[20] == parts[21] == parts[3] == 3 and parts[22] == 5 and parts[28] == 27
    assert all(parts[i] == i for i in parts if i not in (20, 21, 22, 28))
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_near_duplicate_threshold_is_lower_in_the_pipeline(spark):
    text = words(70, 204)
    edited = [f"new{i}" if i in (30, 80, 130, 180) else w for i, w in enumerate(text)]  # 180 of 220 shingles shared: 0.82
    pair = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(edited))], "doc_id long, text string")
    assert {r.component_id for r in near_duplicates.near_duplicates(pair).collect()} == {1, 2}
    assert corpus_pipeline.drop_near_duplicates(spark, pair, "").count() == 1


def test_benchmark_copies_are_found_also_when_edited(spark, docs, empty):
    exact, changed = words(7, 127)[10:50], words(8, 128)[20:60]
    changed[10], changed[25:27] = "new", ["x"]
    items = [(1, " ".join(exact)), (2, " ".join(changed)), (3, " ".join(words(77, 40))), (4, None), (5, "")]
    items = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in decontamination.contaminated(docs, items).collect()}
    assert set(found) == {(7, 1), (8, 2)} and found[7, 1] == 1.0 > found[8, 2] > 0.7
    assert decontamination.contaminated(empty, items).count() == 0
    assert decontamination.contaminated(docs, items.limit(0)).count() == 0


def test_many_edited_benchmark_copies_are_all_found(spark):
    item = words(80, 40)
    edited = [f"other{i}" if i % 8 == 7 else w for i, w in enumerate(item)]
    texts = {0: item, 1: words(81, 90)} | {i: words(100 + i, 50) + edited + words(200 + i, 50) for i in range(2, 14)}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(words(82, 40)))], "item_id long, text string")
    found = {r.doc_id: r.score for r in decontamination.contaminated(docs, items).collect()}
    assert set(found) == set(texts) - {1} and found[0] == 1.0 and all(found[i] > 0.8 for i in range(2, 14))


def test_benchmark_copies_match_the_alignment_of_every_pair(spark):
    """Random edits of items, checked against aligning each document with each item."""
    rng = np.random.default_rng(5)
    common = [f"usual{i}" for i in range(12)]
    items = [["which", "of", "the", "following"] + [w if rng.random() < 0.7 else str(rng.choice(common)) for w in words(300 + i, n)]
             for i, n in enumerate([3, 8, 20, 36, 36, 46, 80, 150])]
    texts = []
    for i in range(160):
        copy = []
        for at, word in enumerate(items[i % len(items)]):
            kind = rng.random() * (1 + 2 * (i % 3)) if i >= 16 else at % (3 if i < 8 else 1)
            if i < 8:    # every third word changed
                copy.append(f"new{at}" if kind == 2 else word)
            elif i < 16:  # a new word after each word
                copy += [word, f"new{at}"]
            else:
                copy += [word] if kind > 0.6 else [] if kind < 0.2 else [str(rng.choice(common))] if kind < 0.4 else [word, f"new{at}"]
        texts.append(words(500 + i, 30) + copy + [str(w) for w in rng.choice(common, 40)])
    hashed = lambda text: np.array([hash(w) for w in text])
    expected = {}
    for i, text in enumerate(texts):
        for j, item in enumerate(items):
            score, _ = decontamination.align(hashed(text), hashed(item))
            if score >= min(len(item), 50):
                expected[i, j] = min(1.0, score / 2 / min(len(item), 50))
    found = decontamination.contaminated(
        spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"),
        spark.createDataFrame([(j, " ".join(t)) for j, t in enumerate(items)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): r.score for r in found} == expected and len(expected) > 100


def test_benchmark_items_of_several_scans_are_found_in_one_text(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SCAN_WORDS", 10)
    items = [(i, " ".join(words(90 + i, 3))) for i in range(12)]
    docs = spark.createDataFrame([(1, " ".join(t for _, t in items))], "doc_id long, text string")
    found = decontamination.contaminated(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.item_id, r.score) for r in found} == {(i, 1.0) for i in range(12)}


def test_alignment_score():
    assert decontamination.align(np.array([9, 1, 2, 3, 9]), np.array([1, 2, 3])) == (6, 4)
    assert decontamination.align(np.array([1, 2, 8, 3, 4]), np.array([1, 2, 3, 4])) == (7, 5)
    assert decontamination.align(np.array([5]), np.array([1])) == (0, 0)


def test_personal_data_matches_plain_patterns(spark, empty):
    texts = ["a@b.c_d@e.f @@a@b.c@d.e x@y", "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.4", "4111 1111-1111 1111, 4111 1111 1111 1112",
             "é+1 (555) 555-1234-+1 5 +12345678901 - ", "a@b..c a@b.c.", None, "", "a" * 50_000 + "1" * 50_000]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    emails, ips = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
    for r in found:
        text = (texts[r.doc_id] or "")[:1000]
        own = {(s.kind, s.start, s.stop) for s in r.spans if s.base}
        assert {s for s in own if s[0] == 0} == {(0, m.start(), m.end()) for m in re.finditer(emails, text)}
        assert {s for s in own if s[0] == 1} == {(1, m.start(), m.end()) for m in re.finditer(ips, text)
                                                 if max(map(int, m[0].split("."))) < 256}
    kinds = {r.doc_id: [(s.kind, s.start) for s in r.spans if s.base] for r in found}
    assert kinds[2] == [(2, 0)] and kinds[3] == [(3, 1), (3, 24)]
    assert personal_data.find_personal_data(empty).count() == 0


def _labelled(spark, bad: str):
    texts = [(i, " ".join(words(i, 40)) + (f" {bad} " * (i % 3 == 0))) for i in range(400)]
    labels = [(i, int(i % 3 != 0), int(i % 3 == 0)) for i in range(400)] + [(None, None, None)]
    return spark.createDataFrame([*texts, (None, None), (401, "")], "doc_id long, text string"), \
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_classifiers_learn_and_score_every_row(spark, empty):
    docs, labels = _labelled(spark, "stupid! stupid! stupid! |||| |||| ||||")
    held = lambda i: i is not None and i < 400 and i % 5 == 0
    toxic = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels), ["doc_id"]).collect()
    good = quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()
    for found, wrong in ((toxic, lambda r: (r.score >= 0.5) != (r.doc_id % 3 == 0)), (good, lambda r: (r.score >= 0.5) != (r.doc_id % 3 != 0))):
        assert len(found) == 402 and all(0 <= r.score <= 1 for r in found)
        assert sum(wrong(r) for r in found if held(r.doc_id)) <= 2
    assert toxicity.fit_toxicity(docs, labels.limit(0)) == {} or toxicity.fit_toxicity(docs, labels.limit(0)).keys() == {-1}
    assert quality.score_quality(empty, quality.fit_quality(docs, labels.limit(0))).count() == 0


def test_mix_meets_targets_within_a_document(spark):
    draw = random.Random(1)
    rows = [(i, (None, "a", "b", "c")[min(3, i % 7)], draw.randint(0, 50)) for i in range(3000)]
    docs = spark.createDataFrame([*rows, rows[5]], "doc_id long, source string, size long")
    copies, targets = mixing.mix(docs)
    taken, again = Counter(), copies.collect()
    sizes = {(r[0], r[1]): r[2] * (2 if i == 5 else 1) for i, r in enumerate(rows)}
    for r in again:
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * sizes[r.doc_id, r.source]
    targets = {r.source: r for r in targets.collect()}
    assert sum(r.target for r in targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(abs(taken[s] - r.target) <= 51 and r.target <= 2 * r.source_size + 1e-6 for s, r in targets.items())
    assert sorted(map(str, mixing.mix(docs.repartition(5))[0].collect())) == sorted(map(str, again))
    assert mixing.mix(docs.limit(0))[0].count() == 0


def test_shards_have_near_equal_bytes_and_gapless_slots(spark, docs, empty):
    many = spark.range(4000).selectExpr("id as doc_id", "repeat('x', cast(if(id < 1300, 20, id % 50) as int)) as text", "'a' as slot")
    placed = sharding.shard_documents(many, 8).collect()
    sizes, slots = Counter(), {}
    for r in placed:
        sizes[r.shard] += len(r.text) + 8
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(placed) == 4000 and max(sizes.values()) < 1.03 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_documents(docs).count() == docs.count() and sharding.shard_documents(empty).count() == 0


def test_fingerprints_estimate_and_merge(spark, docs, empty):
    from pyspark.sql import functions as F
    a, b = words(1, 900), words(2, 600)
    rows = spark.createDataFrame([("x", " ".join(a)), ("x", " ".join(b)), ("y", " ".join(a[:450] + b))], "k string, text string")
    sketched = rows.withColumn("s", fingerprints.sketch(F.col("text")))
    merged = {r.k: r.s for r in fingerprints.merge_by(sketched, "k", "s").collect()}
    got = spark.createDataFrame([(merged["x"], merged["y"])], "x array<int>, y array<int>").select(
        fingerprints.resemblance(F.col("x"), F.col("y")), fingerprints.containment(F.col("y"), F.col("x")),
        fingerprints.distinct_shingles(F.col("x"))).first()
    assert got[0] == pytest.approx(1042 / 1496, abs=0.15) and got[1] > 0.8 and got[2] == pytest.approx(1492, rel=0.3)
    followed = fingerprints.with_next(docs.select("doc_id", "text"), ["doc_id"]).collect()
    assert len(followed) == docs.count()
    assert {r.doc_id: r.next and r.next.doc_id for r in followed if r.doc_id in (0, 5, 30, None)} == {0: 1, 5: 6, 30: 0, None: None}
    assert fingerprints.with_next(empty.select("doc_id", "text"), ["doc_id"]).count() == 0


def test_pipeline_stages_take_odd_rows_and_keep_columns(spark, docs, empty, tmp_path):
    spark.createDataFrame([(1, 1, 0), (2, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, " ".join(words(7, 127)[10:50]))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        for table in (docs, empty):
            kept = stage(spark, table, str(tmp_path))
            assert set(docs.columns) <= set(kept.columns) and (name != "sharding") == (kept.columns == docs.columns)
            assert (kept.count() > 0) == (table is docs)
    left = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert 7 not in left and len(left & {27, 28}) <= 1 and len(left & {3, 20, 21}) == len(left & {5, 22}) == 1


def test_pipeline_drops_leaks_and_copies_without_an_id(spark, tmp_path):
    leak, text, other = (" ".join(words(i, 60)) for i in (400, 401, 402))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = spark.createDataFrame([(None, leak), (None, text), (None, text), (4, other), (4, leak)], "doc_id long, text string")
    clean = corpus_pipeline.drop_contaminated(spark, rows, str(tmp_path))
    assert sorted((r.doc_id or 0, r.text) for r in clean.collect()) == sorted([(0, text), (0, text), (4, other)])
    assert sorted((r.doc_id or 0, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, clean, "").collect()) == \
        sorted([(0, text), (4, other)])



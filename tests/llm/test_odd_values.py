"""Single odd values that must neither stop an operator nor bend its result; all of them are made up for the tests."""

from __future__ import annotations

import zlib

import pytest
from pyspark.sql import functions as F

from donorlake.llm import fingerprints, mixing, personal_data, sharding
from tests.llm.test_operators import words


def test_addresses_with_thousands_of_zeros():
    assert personal_data.base_spans("0" * 5000 + ".1.1.1") == [(0, 1, 5006)]
    assert personal_data.base_spans("0.0.0.0 256.0.0.1") == [(0, 1, 7)]


def test_sources_that_would_fill_up_alike_share_everything(spark):
    sizes = spark.createDataFrame([("a", 300), ("b", 10), ("c", 10), ("d", 300)], "source string, source_size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert sum(targets.values()) == pytest.approx(930) and targets["b"] == targets["c"] == 20
    assert targets["a"] == pytest.approx(targets["d"])


def test_next_document_among_far_apart_and_dense_ids(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "BLOCK_ROWS", 20)
    ids = [-9 * 10 ** 18, -5, *range(1000, 1700), 10 ** 12, *range(10 ** 15, 10 ** 15 + 3000, 10), 9 * 10 ** 18]
    docs = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string").repartition(4)
    cut = fingerprints._id_blocks(docs)(docs)
    assert cut.groupBy("block").count().agg(F.max("count")).first()[0] <= 20 * fingerprints.UNEVEN
    found = {r.doc_id: r.next.text for r in fingerprints.with_next(docs, ["text"]).collect()}
    assert found == {a: str(b) for a, b in zip(ids, [*ids[1:], ids[0]])}


def test_fingerprint_query_returns_the_edited_text(spark, tmp_path):
    import hashlib
    texts = {1: " ".join(words(1, 80)), 2: "é🙂b", 5: None, 9: "tail of five short words"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in fingerprints.document_fingerprints(spark, str(tmp_path)).collect()}
    order = list(texts)
    for i, following in zip(order, [*order[1:], order[0]]):
        own, half = texts[i] or "", len(texts[i] or "") // 2
        edited = own[:len(own) - half] + (texts[following] or "")[:half]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= rows[i].near_edited <= 1 and 0 <= rows[i].near_next <= 1


def test_shard_query_numbers_many_parts_without_gaps(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sharding, "PART_BYTES", 500)
    texts = [(i, None if i == 3 else f"text {i} " * (i % 9)) for i in range(3000)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows, slots = sharding.document_shards(spark, str(tmp_path)).collect(), {}
    for r in rows:
        text = (texts[r.doc_id][1] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(text) + 8, zlib.crc32(text), "bytes", None)
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == 3000 and set(slots) == set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())

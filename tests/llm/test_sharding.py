"""Jump consistent hashing against its published loop, and the numbering of rows in shards."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from pricebook.llm import sharding


def jump(key: int, shards: int) -> int:
    key, shard, target = key % (1 << 64), -1, 0
    while target < shards:
        shard = target
        key = (key * 2862933555777941757 + 1) % (1 << 64)
        target = int((shard + 1) * (float(1 << 31) / float((key >> 33) + 1)))
    return shard


def test_shard_equals_the_published_loop(spark):
    keys = [0, 1, 2, -1, -(2**63), 2**63 - 1, *range(10, 4000, 7), *(k * 0x9E3779B97F4A7C1 for k in range(1, 12))]
    rows = spark.createDataFrame([(k,) for k in keys], "k bigint")
    for shards in (1, 2, 40, 41, 700):
        got = rows.select("k", sharding.jump_shard(F.col("k"), shards)).collect()
        assert [s for _, s in got] == [jump(k, shards) for k, _ in got]


def test_a_new_shard_takes_rows_only_into_itself(spark):
    placed = sharding.assign_shards(spark.range(20_000).withColumnRenamed("id", "doc_id"), 40).collect()
    moved = [r for r in placed if r.shard != r.grown_shard]
    assert {r.grown_shard for r in moved} == {40}
    assert 0.6 * 20_000 / 41 < len(moved) < 1.4 * 20_000 / 41


def test_slots_are_gapless_and_odd_rows_are_kept(make_documents, odd_texts):
    docs = make_documents(odd_texts + [(i, "t") for i in range(100, 600)] + [(4, "same key again")])
    sizes = sharding.document_sizes(docs)
    placed = sharding.assign_shards(sizes, 3).collect()
    assert len(placed) == docs.count()
    for shard, count in Counter(r.shard for r in placed).items():
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(count))
    by_key = {r.doc_id: r for r in placed}
    assert by_key[1].size == 16 and by_key[1].text_crc32 == 0
    assert by_key[7].size == 16 + len(dict(odd_texts)[7].encode())
    assert by_key[None].shard == jump(0, 3)


def test_columns_named_like_new_ones_are_replaced_and_empty_tables_pass(make_documents):
    docs = make_documents([(1, "a")])
    assert sharding.assign_shards(docs, 1).select("shard", "text").collect() == [(0, "a")]
    assert sharding.assign_shards(docs.limit(0), 5).count() == 0

"""Token ids of the corpus jobs against the tokenizer libraries, on given and odd texts."""

from __future__ import annotations

import base64
import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from pricebook.llm import merge_replay, packing, token_files
from pricebook.llm.token_encoding import library_encoder

PIECES = [" ", " ", "a", "b", "\n", "\t", "'s", "9", "!", "é", "　", "\x1f", "\x85", "日", "the", "<|endoftext|>"]


def random_texts(count):
    draw = random.Random(7)
    return ["".join(draw.choices(PIECES, k=draw.randint(0, 16))) for _ in range(count)]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def library(vocabulary_text):
    tokenizer = Tokenizer.from_str(vocabulary_text("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def documents(spark, make_documents, odd_texts, small):
    given = [(r.doc_id + 1000, r.text) for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    return make_documents(odd_texts + given)


def test_cut_encoding_equals_the_library(vocabulary_text, library):
    texts = random_texts(5000)
    offsets, ids = library_encoder(vocabulary_text("byte_bpe_50k.json"))(pa.array(texts))
    for i, text in enumerate(texts):
        assert ids[offsets[i] : offsets[i + 1]].tolist() == library(text), repr(text)


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_token_files_give_back_every_id_in_key_order(spark, documents, vocabulary_text, library, tmp_path, encoding):
    folder = str(tmp_path / "tokens")
    token_files.write_token_files(documents, vocabulary_text("byte_bpe_50k.json"), folder, 2, encoding)
    got = token_files.read_token_files(spark, folder).orderBy("start").collect()
    texts = {r.doc_id: r.text for r in documents.collect()}
    assert [r.doc_id for r in got] == sorted(texts, key=lambda k: (k is not None, k))
    start = 0
    for row in got:
        assert row.start == start and row.ids == [*library(texts[row.doc_id]), 2]
        start += row.n_tokens
    sums = token_files.with_id_checksum(token_files.read_token_files(spark, folder)).collect()
    assert {r.doc_id: r.ids_crc32 for r in sums} == {r.doc_id: checksum(r.ids) for r in got}


def test_packed_sequences_hold_every_id_once(documents, vocabulary_text, library):
    packed = packing.pack_documents(documents, vocabulary_text("byte_bpe_50k.json"), 1, with_ids=True).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for piece in packed:
        by_document[piece.doc_id].append(piece)
        by_sequence[piece.sequence_id].append(piece)
        assert piece.length == len(piece.ids) and piece.ids_crc32 == checksum(piece.ids)
    texts = {r.doc_id: r.text for r in documents.collect()}
    assert set(by_document) == set(texts)
    for key, pieces in by_document.items():
        pieces.sort(key=lambda p: p.start)
        assert [i for p in pieces for i in p.ids] == [*library(texts[key]), 1]
        assert all(p.doc_tokens == sum(q.length for q in pieces) for p in pieces)
    filled = 0
    for pieces in by_sequence.values():
        pieces.sort(key=lambda p: p.offset)
        assert [p.offset for p in pieces] == np.cumsum([0, *(p.length for p in pieces[:-1])]).tolist()
        filled += (total := sum(p.length for p in pieces))
        assert total <= packing.CAPACITY
    assert filled > 0.96 * packing.CAPACITY * len(by_sequence)


def test_windows_are_near_equal_and_rise_when_one_overflows():
    sizes = [random.Random(3).randint(1, 512) for _ in range(400)]
    windows = packing.even_windows(sizes, 2048)
    totals = [sum(sizes[i] for i in w) for w in windows]
    assert sorted(i for w in windows for i in w) == list(range(400))
    assert max(totals) <= 2048 and max(totals) - min(totals) < 60
    assert len(packing.even_windows([6, 6, 6], 10)) == 3
    assert packing.even_windows([], 10) == []


def test_equal_and_very_short_pieces_fill_windows():
    for sizes in ([1] * 50_000, [511] * 2_000, [2048] * 3):
        windows = packing.even_windows(sizes, 2048)
        assert sorted(i for window in windows for i in window) == list(range(len(sizes)))
        totals = [sum(sizes[i] for i in window) for window in windows]
        assert max(totals) <= 2048 and max(totals) - min(totals) <= max(sizes)


def test_repeated_rows_are_spread_over_groups(spark):
    """20,000 rows of one key and one text, invented for the test."""
    pieces = spark.range(20_000).selectExpr(
        "7L AS doc_id", "0L AS start", "400L AS length", "1L AS ids_crc32", "400L AS doc_tokens"
    )
    packed = packing.pack(pieces)
    groups = packed.groupBy((packed.sequence_id / 2**32).cast("int")).count().collect()
    assert sum(r["count"] for r in groups) == 20_000 and max(r["count"] for r in groups) < 1_000
    assert packed.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 2048").count() == 0


def test_merge_replay_equals_the_library(documents, vocabulary_text):
    ranks = vocabulary_text("byte_bpe_multi_50k.tiktoken")
    table = {base64.b64decode(a): int(b) for a, b in map(str.split, ranks.splitlines())}
    own = tiktoken.Encoding("own", pat_str=merge_replay.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    texts = random_texts(5000)
    offsets, ids = merge_replay._replay(ranks)[0](pa.array(texts))
    for i, text in enumerate(texts):
        assert ids[offsets[i] : offsets[i + 1]].tolist() == own.encode_ordinary(text), repr(text)
    want = {r.doc_id: r.text or "" for r in documents.collect() if r.doc_id != 9}
    encoded = {r.doc_id: r for r in merge_replay.encode_documents(documents, ranks).collect()}
    digests = {r.doc_id: r for r in merge_replay.document_digests(documents, ranks).collect()}
    assert encoded[9].decoded == b"x" * 100_000
    for key, text in want.items():
        ids = own.encode_ordinary(text)
        assert encoded[key].ids == ids and encoded[key].decoded == text.encode()
        assert digests[key].n_tokens == len(ids)
        assert digests[key].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert digests[key].decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_words_whose_merges_open_lower_ranks():
    """A made-up vocabulary where a longer token ranks below a part of it."""
    tokens = [bytes([b]) for b in range(256)] + [b"bc", b"ab", b"abc", b"aa", b"cab"]
    ranks = {token: i for i, token in enumerate(tokens)}
    ranks[b"abc"], ranks[b"bc"] = ranks[b"bc"], ranks[b"abc"]
    lines = "\n".join(f"{base64.b64encode(t).decode()} {r}" for t, r in ranks.items())
    own = tiktoken.Encoding("own", pat_str=merge_replay.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    merges = merge_replay.MergeReplay(lines)
    draw = random.Random(5)
    words = ["".join(draw.choices("abc", k=draw.randint(1, 9))) for _ in range(3000)]
    counts, ids = merges.encode([w.encode() for w in words])
    parts = np.split(ids, np.cumsum(counts)[:-1])
    assert [p.tolist() for p in parts] == [own.encode_ordinary(w) for w in words]


def test_empty_tables(make_documents, vocabulary_text, spark, tmp_path):
    none = make_documents([(1, "a")]).limit(0)
    assert packing.pack_documents(none, vocabulary_text("byte_bpe_50k.json"), 1).count() == 0
    assert merge_replay.document_digests(none, vocabulary_text("byte_bpe_multi_50k.tiktoken")).count() == 0
    token_files.write_token_files(none, vocabulary_text("byte_bpe_50k.json"), str(tmp_path / "none"), 2)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0

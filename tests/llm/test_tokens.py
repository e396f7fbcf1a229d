from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlake.llm import packing
from matchlake.llm.packing import file_order, pack
from matchlake.llm.token_files import decode, encode, read_documents, token_at, token_digests, write_tokens
from matchlake.llm.tokens import encoder, tokenizer_file


def test_codes_round_trip_and_give_any_token():
    ids = np.random.default_rng(1).integers(0, 1 << 18, 5000).astype(np.uint32) >> np.arange(5000) % 18
    levels = encode(ids)
    assert (decode(levels) == ids).all()
    assert all(token_at(levels, k) == ids[k] for k in range(0, 5000, 7))
    assert len(decode(encode(ids[:0]))) == 0


@pytest.mark.parametrize("text", ["It's fine, don't.", "É́a ῅ İ ß", "a\tb\x1fc\n\nd", "<|endoftext|> x<|", "10th 中文"])
def test_words_encode_as_whole_texts_do(text):
    found = encoder(tokenizer_file())
    assert found.ids(text).tolist() == found.tokenizer.encode(text, add_special_tokens=False).ids


def test_token_files_follow_document_order(spark, odd_docs, tmp_path):
    write_tokens(odd_docs, f"{tmp_path}/tokens", tokenizer_file())
    rows = token_digests(read_documents(spark, f"{tmp_path}/tokens")).orderBy("start").collect()
    ids = encoder(tokenizer_file()).ids
    texts = sorted(((r["doc_id"] is not None, r["doc_id"], r["text"] or "") for r in odd_docs.collect()), key=str)
    texts.sort(key=lambda t: (t[1] or 0, t[2]))
    start = 0
    for row, (_, doc_id, text) in zip(rows, texts, strict=True):
        want = np.append(ids(text), 2).astype("<u4")
        assert tuple(row) == (doc_id, start, len(want), zlib.crc32(want.tobytes()))
        start += len(want)


def test_sequences_are_gapless_and_few(odd_docs, no_docs):
    rows = pack(odd_docs, tokenizer_file(), capacity=512).collect()
    assert len({(r["sequence_id"], r["offset"]) for r in rows}) == len(rows)
    sequences = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= 512
    simple = []  # what first fit, longest first, would take
    for length in sorted((r["length"] for r in rows), reverse=True):
        at = next((k for k, used in enumerate(simple) if used + length <= 512), len(simple))
        simple[at : at + 1] = [length + (simple[at] if at < len(simple) else 0)]
    assert len(sequences) <= len(simple)
    assert pack(no_docs, tokenizer_file()).agg(F.count("*")).first()[0] == 0


def test_sequences_follow_the_order_of_files_of_unequal_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(packing, "ISLAND_PIECES", 50)
    # Later files are larger, and Spark reads large files first.
    sizes = [20, 60, 140, 380]
    file_of = [k for k, n in enumerate(sizes) for _ in range(n)]
    rows = [(k, "word " * (5 + k * 7 % 40), file_of[k]) for k in range(sum(sizes))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, file int").repartitionByRange(4, "file")
    docs.sortWithinPartitions("doc_id").write.parquet(f"{tmp_path}/docs")
    read = spark.read.parquet(f"{tmp_path}/docs")
    sequences = {}
    for r in pack(read, tokenizer_file(), capacity=128, order=file_order()).orderBy("sequence_id", "offset").collect():
        sequences.setdefault(r["sequence_id"], []).append(r["doc_id"])
    firsts = [ids[0] for ids in sequences.values()]
    assert sorted(k for ids in sequences.values() for k in ids) == list(range(600))
    assert firsts == sorted(firsts) and all(ids == sorted(ids) for ids in sequences.values())
    near = [ids[-1] - ids[0] < 100 for ids in sequences.values()]
    assert sum(near) > 0.8 * len(near)

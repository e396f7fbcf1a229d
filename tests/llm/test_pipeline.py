"""The stages of the corpus pipeline on odd rows. All texts are made up for the tests."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from conftest import made_up_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, text_key string"


@pytest.fixture(scope="module")
def docs(spark):
    base, shared = made_up_text(1, 200), made_up_text(2, 80)
    texts = {1: base, 2: base, 3: base + " end", 4: None, 5: "", 6: f"{made_up_text(6, 50)} {shared}", 7: f"{shared} {made_up_text(7, 50)}"}
    texts |= {k: made_up_text(k, 20 + k) for k in range(10, 40)}
    rows = [(k, text, "en", f"s{k % 3}" if k % 5 else None, len(text or ""), f"mine {k}") for k, text in texts.items()]
    return spark.createDataFrame([*rows, rows[-1], (None, base, None, None, None, None)], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    labels = [(k, int(k % 2), 0) for k in range(10, 40)] + [(None, 1, 0), (1, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def rows_of(found) -> Counter:
    return Counter(map(tuple, found.collect()))


def test_classifier_keeps_whole_rows(spark, docs, tables):
    kept = corpus_pipeline.keep_good(spark, docs, tables)
    assert kept.columns == docs.columns
    assert not rows_of(kept) - rows_of(docs)


def test_one_document_of_each_group_of_copies_stays(spark, docs, tables):
    kept = corpus_pipeline.drop_near_copies(spark, docs, tables)
    assert kept.columns == docs.columns
    want = Counter({row: 1 for row in rows_of(docs) if row[0] not in (2, 3)})
    # Texts without words are copies of each other only when they are equal; a null text is empty.
    del want[next(row for row in want if row[0] == 5)]
    assert rows_of(kept) == want


def test_repeated_strings_are_cut_and_other_columns_stay(spark, docs, tables):
    found = corpus_pipeline.cut_repeated_strings(spark, docs, tables)
    assert found.columns == docs.columns
    assert Counter((row[0], *row[2:4], row[5]) for row in found.collect()) == Counter((row[0], *row[2:4], row[5]) for row in docs.collect())
    texts = {row["doc_id"]: row["text"] for row in found.collect()}
    assert (texts[1], texts[10]) == ("", made_up_text(10, 30)) and len(texts[6]) < 300
    assert all(row["n_chars"] == len(row["text"]) for row in found.collect())


def test_mix_keeps_every_row(spark, docs, tables):
    assert rows_of(corpus_pipeline.mix_sources(spark, docs, tables)) == rows_of(docs)


def test_every_document_is_packed_without_gaps(spark, docs, tables, tmp_path):
    corpus_pipeline.mix_sources(spark, docs, tables).write.parquet(f"{tmp_path}/mix")
    pieces = corpus_pipeline.pack_sequences(spark, spark.read.parquet(f"{tmp_path}/mix"), tables).collect()
    assert Counter(row["doc_id"] for row in pieces if row["piece"] == 0) == Counter(row["doc_id"] for row in docs.collect())
    ends = Counter()
    for row in sorted(pieces, key=lambda row: (row["sequence_id"], row["offset"])):
        assert row["offset"] == ends[row["sequence_id"]]
        ends[row["sequence_id"]] += row["length"]
    assert max(ends.values()) <= 2048

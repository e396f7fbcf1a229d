"""Ranked search compared with scoring every document for every item in plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter

from conftest import made_up_text

from matchlake.llm import lexical_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
DOCS = "doc_id long, text string, m long, bag string"


def counts(text: str | None) -> Counter:
    return Counter(word.translate(SMALL) for word in WORD.findall(text or ""))


def plain_ranking(docs: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    bags = [(doc_id, counts(text)) for doc_id, text in docs]
    n_docs, n_words = sum(1 for _, bag in bags if bag), sum(sum(bag.values()) for _, bag in bags)
    holding, found = Counter(word for _, bag in bags for word in bag), []
    for item_id, text in items:
        scored = []
        for doc_id, bag in bags:
            m = 50 + 50 * sum(bag.values()) * n_docs // max(n_words, 1)
            terms = [
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[word] + 1)))
                * (10**9 * bag[word] // (1000 * bag[word] + 20 * m))
                for word in counts(text)
                if word in bag
            ]
            if doc_id is not None and sum(terms) > 0:
                scored.append((-sum(terms), doc_id))
        found += [(item_id, place + 1, doc_id, -score) for place, (score, doc_id) in enumerate(sorted(scored)[:top])]
    return sorted(found)


def test_equals_plain_ranking(spark, monkeypatch):
    texts = [made_up_text(k % 40, 5 + 7 * (k % 11)) for k in range(150)]
    docs = [(k, text) for k, text in enumerate(texts)]
    docs += [(200, None), (201, ""), (202, "W1, w1!W2 ÉTÉ"), (203, "été w2"), (204, "w5 " * 9000), (204, "w5"), (None, "w1 w2")]
    items = [(k, made_up_text(1000 + k, 6)) for k in range(7)] + [(50, "w1 w1 ÉTÉ"), (51, None), (52, "nowhere")]
    rows = spark.createDataFrame([(doc_id, text, 1, "x") for doc_id, text in docs], DOCS).repartition(5)
    monkeypatch.setattr(lexical_search, "ITEMS_A_BLOCK", 4)
    got = lexical_search.rank(rows, spark.createDataFrame(items, "item_id long, text string"), top=20)
    assert sorted(map(tuple, got.collect())) == plain_ranking(docs, items, 20)


def test_copies_take_places_by_id(spark):
    docs = spark.createDataFrame([(k, "same words here", 0, "") for k in range(300, 0, -1)] + [(0, "other", 0, "")], DOCS)
    got = lexical_search.rank(docs, spark.createDataFrame([(1, "words"), (1, "same")], "item_id long, text string"), top=50)
    assert [row["doc_id"] for row in got.orderBy("rank").collect()] == list(range(1, 51))


def test_without_documents_or_items(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.rank(docs, items).count() == 0
    assert lexical_search.rank(spark.createDataFrame([(1, "a", 0, "")], DOCS), items.limit(0)).count() == 0

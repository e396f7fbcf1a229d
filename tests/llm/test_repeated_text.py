from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np

from matchlake.llm.passages import identified, shared_runs
from matchlake.llm.repeated_bytes import Suffixes, byte_runs, remove_repeated
from matchlake.llm.repeated_words import PassageIndex, remove_seen


def test_repeated_strings_match_brute_force(odd_docs):
    texts = [(r["doc_id"], (r["text"] or "").encode()) for r in odd_docs.collect()]
    seen = Counter(t[p : p + 200] for _, t in texts for p in range(len(t) - 199))
    want = Counter()
    for doc_id, text in texts:
        gone = np.zeros(len(text), bool)
        for p in range(len(text) - 199):
            if seen[text[p : p + 200]] > 1:
                gone[p : p + 200] = True
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        want[doc_id, len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()] += 1
    got = remove_repeated(odd_docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert Counter(map(tuple, got)) == want


def test_words_seen_earlier_match_brute_force(odd_docs):
    last = 1 << 63
    texts = [(last if r["doc_id"] is None else r["doc_id"], (r["text"] or "").split()) for r in odd_docs.collect()]
    first = {}
    for doc_id, words in texts:
        for p in range(len(words) - 12):
            window = tuple(words[p : p + 13])
            first[window] = min(first.get(window, last), doc_id)
    want = Counter()
    for doc_id, words in texts:
        gone = {k for p in range(len(words) - 12) if first[tuple(words[p : p + 13])] < doc_id for k in range(p, p + 13)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        want[None if doc_id == last else doc_id, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()] += 1
    got = remove_seen(odd_docs).select("doc_id", "n_words", "n_removed", "kept_sha256").collect()
    assert Counter(map(tuple, got)) == want


def test_suffixes_sort_as_bytes_do():
    strings = [b"banana", b"ananas", b"band", b"ban", b"banana", b"\xff\x00"]
    order = Suffixes(strings, np.zeros(len(strings), np.int64)).order()
    assert [strings[k] for k in order] == sorted(strings)


def test_backward_search_finds_the_earliest_document():
    index = PassageIndex([b"a b c d", b"b c d e", b"c d e f"], np.array([5, 3, 4]))
    assert [e.tolist() for e in index.earliest(3)] == [[5, 3], [3, 3], [3, 4]]


def test_empty_tables(no_docs):
    assert remove_repeated(no_docs).count() == 0
    assert remove_seen(no_docs).count() == 0


def test_long_words_that_differ_are_told_apart(spark):
    # Two strings of 1,024 letters whose polynomials are equal modulo 2**64 for every base.
    bits = [bin(k).count("1") % 2 for k in range(1024)]
    one, other = ("".join("ab"[bit ^ flip] for bit in bits) for flip in (0, 1))
    rest = " ".join(f"v{k}" for k in range(12))
    docs = spark.createDataFrame([(1, f"{one} {rest}"), (2, f"{other} {rest}"), (3, f"{one} {rest}")], "doc_id long, text string")
    removed = {row["doc_id"]: row["n_removed"] for row in remove_seen(docs).collect()}
    assert removed == {1: 0, 2: 0, 3: 13}


def test_only_runs_that_may_share_a_window_are_compared(spark):
    # Made-up texts that share a phrase of 120 bytes: enough for an anchor, too little for a window of 200.
    rng = random.Random(1)
    phrase, *rest = ("".join(rng.choices("abcdefgh ", k=n)) for n in [120] + [300] * 42)
    texts = [rest[k] + phrase + rest[k + 20] for k in range(20)]
    for more, shared in (([], 0), ([rest[40] + texts[0][200:430] + rest[41]], 2)):
        docs = identified(spark.createDataFrame(list(enumerate(texts + more)), "doc_id long, text string"))
        assert shared_runs(docs, byte_runs, earlier=False).count() == shared

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from matchlake.llm import near_copies
from matchlake.llm.fingerprints import compare_with_edited, containment, from_text, merge, resemblance, text_sketches
from matchlake.llm.near_copies import (
    bags,
    likeness,
    likely_needed,
    linked_blocks,
    near_copy_classes,
    overlaps,
    placed_texts,
    signatures,
)
from matchlake.llm.similar_vectors import link_vectors


def test_near_copies_share_a_class(odd_docs, no_docs):
    found = {(r["doc_id"], r["class_id"], r["kept"]) for r in near_copy_classes(odd_docs).collect()}
    assert {(1, 1, True), (2, 1, False), (3, 1, False), (5, 5, True), (6, 6, True), (7, 6, False)} <= found
    assert (None, None, True) in found
    assert near_copy_classes(no_docs).count() == 0


def test_each_text_of_a_shared_id_finds_its_near_copies(spark):
    # Made-up texts: each of the two under id 5 has a near copy under another id.
    one, two = (" ".join(f"{c}{k}" for k in range(200)) for c in "ab")
    rows = [(5, one), (5, two), (7, one + " end"), (8, two + " end"), (3, "something else")]
    found = near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(3, 3, True), (5, 5, True), (5, 5, True), (7, 5, False), (8, 5, False)]


def test_an_odd_text_in_a_large_bucket_meets_each_other_text_once(spark):
    members = spark.range(5001).selectExpr("1L as bucket", "id", "if(id = 7, 7L, 0L) as class")
    places = {}
    for row in placed_texts(members).collect():
        places.setdefault(row["place"], []).append(row["settled"])
    assert sum(p.count(False) * len(p) for p in places.values()) < 5100
    assert sum(p.count(True) for p in places.values()) == 5000


def test_links_between_classes_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", 4)
    # Made-up texts: variants of four originals. The given classes put some near copies apart.
    rng, texts = random.Random(5), []
    for k in range(40):
        words = [f"{k % 4}w{j}" for j in range(60)]
        for _ in range(rng.randrange(3)):
            words[rng.randrange(60)] = "other"
        texts.append(" ".join(words))
    found = list(bags(pa.array(texts)))
    given = [0 if k % 4 == 0 and k < 30 else k for k in range(40)]
    members = spark.createDataFrame([(1, k, c) for k, c in enumerate(given)], "bucket long, id long, class long")
    stored = spark.createDataFrame([(k, bag.tobytes()) for k, bag in enumerate(found)], "id long, bag binary")
    alike = {(a, b) for a in range(40) for b in range(40) if a != b and likeness(found[a], found[b]) >= 0.8}
    links = {(r["a"], r["b"]) for r in linked_blocks(members, stored, 0.8).collect()}

    def classes(pairs):
        named = list(range(40))
        for _ in range(40):
            for a, b in pairs:
                named[a] = named[b] = min(named[a], named[b])
        return named

    same = {(a, b) for a in range(40) for b in range(40) if given[a] == given[b]}
    assert links <= alike and classes(links | same) == classes(alike | same) != classes(same)


def test_marks_lose_no_needed_text(spark):
    texts, needed = spark.range(-500, 20000), spark.range(-500, 20000, 7)
    passed = {r["id"] for r in likely_needed(texts, needed).collect()}
    assert set(range(-500, 20000, 7)) <= passed and len(passed) < 3000
    assert likely_needed(texts, needed.where("id is null")).count() == 0


def test_registers_agree_as_often_as_bags_are_alike():
    words = [f"v{k}" for k in range(400)]
    a, b = " ".join(words), " ".join(words[:340] + words[:60])
    one, two = bags(pa.array([a, b]))
    points = signatures([one, two], 2000)
    assert abs((points[0] == points[1]).mean() - likeness(one, two)) < 0.05
    common = likeness(one, two) * (len(one) + len(two)) / (1 + likeness(one, two))
    assert round(common) == overlaps([one, two])[0, 1]


def test_links_of_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(5, 16))
    rows = [(k, k % 2, (centres[k % 5] + rng.normal(size=16) * 0.25).tolist()) for k in range(300)]
    rows += [(300, 0, rows[0][2]), (301, 0, None), (302, 0, [0.0] * 16), (303, None, rows[0][2])]
    rows += [(304, 0, [float("nan")] * 16), (305, 0, [None] * 16), (306, 0, [1.0, 2.0])]
    found = link_vectors(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>"), 0.93)
    vectors = {k: (label, np.array(v)) for k, label, v in rows[:301]}
    unit = np.stack([v / np.linalg.norm(v) for _, v in vectors.values()])
    labels = np.array([label for label, _ in vectors.values()])
    links = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(links, False)
    component = np.arange(301)
    for _ in range(301):
        component = np.minimum(component, np.where(links, component, 999).min(axis=1))
    want = {(k, int(links[k].sum()), int(component[k])) for k in range(301)} | {(k, 0, k) for k in range(301, 307)}
    assert {(r["vec_id"], r["n_links"], r["component_id"]) for r in found.collect()} == want
    assert links.any()


def test_edited_text_takes_its_end_from_the_next_document(odd_docs, no_docs):
    rows = sorted(odd_docs.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, r["text"] or ""))
    got = compare_with_edited(odd_docs).collect()
    assert len(got) == len(rows) and compare_with_edited(no_docs).count() == 0
    by_id = {r["doc_id"]: r for r in got}
    assert by_id[1]["fingerprint"] == by_id[2]["fingerprint"] and by_id[1]["near_next"] == 1
    assert by_id[6]["n_chars"] == 0 and by_id[6]["near_next"] == 1
    assert 0.4 < by_id[10]["near_edited"] < 0.9


def test_sketches_merge():
    one, two, both = text_sketches(pa.array(["a b c d e f g", "p q r s t u", None]))[:2] + [None]
    both = merge([one, two])
    assert resemblance(one, both) == len(one) / len(both) and containment(one, both) == 1
    assert len(from_text("")) == 0

"""MinHash groups against all pairs of plain shingle sets."""

import re

import numpy as np
import pytest

from panelcast.llm import minhash

SCHEMA = "doc_id long, text string, size string, node int"


def shingles(text):
    words = re.findall("[^ \t-\r]+", text or "")
    return set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} - {()}


def plain_groups(texts):
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [len(s) for s in sets], group


@pytest.mark.parametrize("block", [1024, 8])
def test_groups_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK", block)
    rng = np.random.default_rng(7)
    base = [f"w{i}" for i in range(60)]
    texts = [None, "", " \n", "one", "one", "one two", "two one", " "]
    for _ in range(90):  # near copies, many of them close to the limit of similarity
        words = list(base)
        for at in rng.integers(0, 60, rng.integers(0, 7)):
            words[at] = f"new{rng.integers(9999)}"
        texts.append(" ".join(words))
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    rows = minhash.near_duplicate_sets(df).orderBy("doc_id").collect()
    sizes, groups = plain_groups(texts)
    assert [r.n_shingles for r in rows] == sizes
    assert [r.component_id for r in rows] == groups
    assert len(set(groups)) > 10


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(0)
    pool = rng.integers(0, 2**63, 3000).astype(np.uint64)
    a, b = minhash.signatures([np.sort(pool[:2000]), np.sort(pool[1000:])], 2000)
    assert np.mean(a == b) == pytest.approx(1 / 3, abs=0.05)


def test_rows_without_id_and_repeated_rows(spark):
    rows = [(5, "a b c d"), (5, "a b c d"), (None, "A B C D"), (None, "alone here"), (2, None)]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    got = sorted((r.n_shingles, r.component_id or -1) for r in minhash.near_duplicate_sets(df).collect())
    assert got == [(0, 2), (1, -1), (3, 5), (3, 5), (3, 5)]
    assert minhash.near_duplicate_sets(df.limit(0)).count() == 0

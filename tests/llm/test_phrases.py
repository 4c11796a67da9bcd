"""Collocations against a plain count of all word sequences."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm import phrases

SCHEMA = "lang string, text string, n long"


def plain_collocations(rows, min_count, top):
    counts = defaultdict(Counter)
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            for length in (1, 2, 3):
                ends = range(length, len(words) + 1)
                counts[lang or "und"].update(tuple(words[i - length : i]) for i in ends)
    out = []
    for lang, n in counts.items():
        found = []
        total = sum(x for p, x in n.items() if len(p) == 1)
        frequent = {p: a for p, a in n.items() if len(p) > 1 and a >= min_count}
        for p, a in frequent.items():
            longer = [b for q, b in frequent.items() if len(q) > len(p) and p in (q[:-1], q[1:])]
            if any(100 * b >= 50 * a for b in longer):
                continue
            score, k = min((1000000 * a * a // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, total, -score))
    return sorted(out)


@pytest.mark.parametrize("share", [0.9, 0.05])
def test_collocations_match_a_plain_count(spark, share):
    rng = np.random.default_rng(4)
    words = np.array(["New", "york", "city", "é", " ", "the", "\U0001f600", "of", "x" * 50])
    rows = [("en", "new york city, the the the the"), (None, "a b\tc " * 30), ("en", None), ("en", ""), ("fr", " . ")]
    for i in range(120):
        picked = rng.choice(words, 30, p=[0.2, 0.2, 0.2, 0.1, 0.05, 0.1, 0.05, 0.05, 0.05])
        marks = rng.choice([" ", " ", "  ", "\t", ". ", "\n"], 30)
        rows.append(("en" if i % 3 else "de", "".join(w + m for w, m in zip(picked, marks))))
    df = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA)
    got = phrases.collocations(df, min_count=5, top=20, sample_share=share).collect()
    assert sorted(tuple(r) for r in got) == plain_collocations(rows, 5, 20)


def test_scores_pass_64_bits(spark):
    a, l, r = 4 * 10**12, 4 * 10**12 + 3, 5 * 10**12
    score = spark.range(1).select(phrases.association(F.lit(a), F.lit(l), F.lit(r)))
    assert score.first()[0] == 1000000 * a * a // (l * r)


def test_collocations_of_an_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0

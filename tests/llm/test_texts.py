"""Text operators on small rows, held against brute-force versions.

All credentials and insults here are made up for the tests.
"""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm import (
    credentials,
    line_runs,
    mixing,
    multiset_hash,
    ordering,
    quality,
    simhash,
    toxicity,
)

SCHEMA = "doc_id long, text string, source string, spans string"


def docs(spark, texts, sources=None):
    """Documents with a column whose name clashes with an operator's own."""
    sources = sources or [None] * len(texts)
    return spark.createDataFrame([(i, t, s, "x") for i, (t, s) in enumerate(zip(texts, sources))], SCHEMA)


def certain_spans(text):
    out = []
    kinds = (
        (credentials.ASSIGNED, lambda m: len(m.group(2)) >= 12),
        ("AKIA[A-Z0-9]+", lambda m: len(m.group()) >= 18),
        ("[0-9a-f]+", lambda m: len(m.group()) >= 16),
    )
    for kind, (pattern, kept) in enumerate(kinds):
        out += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text or "") if kept(m)]
    return sorted(out)


def test_credentials_match_a_plain_scan(spark):
    texts = [
        None,
        "",
        "secret=token: abcdefghijklmnop",
        "\U0001f600AKIA" + "A" * 20 + " Password = 'abcdef0123456789abcdef'",
        "deadbeef" * 3 + " " + "deadbeef " * 5,
        "api_key=abcdefghijkl1 " * 1500,
    ]
    rows = credentials.credential_spans(docs(spark, texts)).orderBy("doc_id").collect()
    assert [[tuple(s) for s in r.spans] for r in rows] == [certain_spans(t) for t in texts]


def test_weak_parts_need_their_complements(spark):
    opaque = "Zk3" + "aB1" * 12
    apart = f"user=bob\n\n{'x ' * 200}{opaque}"
    texts = [f"user=bob {opaque} https://db.example.com/x", "user=bob", opaque, apart]
    rows = credentials.credential_spans(docs(spark, texts)).orderBy("doc_id").collect()
    assert [[credentials.KINDS[s.kind] for s in r.spans] for r in rows] == [
        ["identifier", "secret", "endpoint"], [], [], [],
    ]


def test_parts_of_one_scope_are_linked(spark):
    opaque = "Zk3" + "aB1" * 12
    settings = "colour = blue\n" * 40
    texts = [
        "aB1" * 101 + " user=bob",
        f"user=bob\n{settings}{opaque}\n{settings}https://db.example.com/x",
        f"user=bob\n{settings}\n{settings}{opaque}",
        f"aws_access_key_id = ASIAMADEUPFORTEST\n{opaque}",
        f'{{"client_id": "bob", "colours": [{"1, " * 300}0], "key": "{opaque}"}}',
    ]
    rows = credentials.credential_spans(docs(spark, texts)).orderBy("doc_id").collect()
    assert [[credentials.KINDS[s.kind] for s in r.spans] for r in rows] == [
        ["secret", "identifier"], ["identifier", "secret", "endpoint"], [], ["identifier", "secret"],
        ["identifier", "secret"],
    ]


def linked_parts(text, reach):
    """Kinds of the parts, weak ones tried against all others. Parts here don't overlap."""
    patterns = (("identifier", r"user=\w+"), ("secret", r"\bZk3\w{33,}"), ("endpoint", r"https://\S+"))
    parts = sorted((m.start(), m.end(), kind) for kind, p in patterns for m in re.finditer(p, text))
    kept = []
    for start, end, kind in parts:
        near = {
            other
            for a, b, other in parts
            if max(a - end, start - b) <= reach or not re.search(r"\n\s*\n", text[min(b, end) : max(a, start)])
        }
        if {"identifier", "secret"} <= near | {kind}:
            kept.append((start, kind, end))
    return kept


def test_sweep_links_parts_like_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(credentials, "_BLOCK", 4)
    rng = np.random.default_rng(2)
    pieces = ["user=bob", "Zk3" + "aB1" * 12, "https://db.example.com/x", "\n", "\n \n", "x " * 15, "y " * 40]
    texts = [" ".join(rng.choice(pieces, 14)) for _ in range(60)]
    rows = credentials.credential_spans(docs(spark, texts), reach=50).orderBy("doc_id").collect()
    got = [[(s.start, credentials.KINDS[s.kind], s.end) for s in r.spans] for r in rows]
    assert got == [linked_parts(t, 50) for t in texts]


def test_fingerprints_ignore_paragraph_order_and_add_up(spark):
    rows = [(1, "a b\nc d e"), (2, "c d e\na b"), (3, "a b"), (4, "c d e"), (5, "a b\nc d")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in multiset_hash.fingerprint_vectors(df, ["doc_id"], "text").collect()}
    assert got[1][1:] == got[2][1:] and got[1].seal != got[5].seal
    assert got[1].sketch == [a + b for a, b in zip(got[3].sketch, got[4].sketch)]
    assert got[1].seal == [(a + b) % 2**32 for a, b in zip(got[3].seal, got[4].seal)]


def test_stored_fingerprints_follow_inserted_and_deleted_paragraphs(spark):
    def prints(rows):
        df = spark.createDataFrame(rows, "doc_id long, text string")
        return multiset_hash.fingerprint_vectors(df, ["doc_id"], "text")

    def changes(rows):
        return spark.createDataFrame(rows, "doc_id long, text string")

    short = [(1, "a b\nc d e"), (2, None), (None, "x"), (4, "same")]
    more = [(1, "new one\nc d e"), (2, "y z"), (None, ""), (9, "no such document")]
    long = [(1, "c d e\na b\nnew one\nc d e"), (2, "\ny z"), (None, "x\n"), (4, "same")]
    grown = multiset_hash.insert_paragraphs(prints(short), changes(more), ["doc_id"])
    shrunk = multiset_hash.delete_paragraphs(prints(long), changes(more), ["doc_id"])
    assert sorted(grown.collect(), key=str) == sorted(prints(long).collect(), key=str)
    assert sorted(shrunk.collect(), key=str) == sorted(prints(short).collect(), key=str)


def test_one_more_word_changes_few_word_groups(spark):
    words = [f"word{i}" for i in range(150)]
    rows = [(1, " ".join(words)), (2, " ".join(["new", *words])), (3, " ".join(words[:70] + words[71:]))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    prints = multiset_hash.fingerprint_vectors(df, ["doc_id"], "text")
    way = multiset_hash.direction(F.col("units"), F.col("sketch")).alias("way")
    ways = prints.select("doc_id", "units", way)
    first = ways.where("doc_id = 1").select(F.col("way").alias("first"))
    got = ways.crossJoin(first).withColumn("near", multiset_hash.likeness(F.col("way"), F.col("first")))
    found = {r.doc_id: (r.units, r.near) for r in got.collect()}
    assert [found[i][0] for i in (1, 2, 3)] == [150, 151, 149]
    assert min(near for _, near in found.values()) > 0.9


def test_edited_texts_take_the_next_documents_start(spark):
    texts = ["one two three four five six", None, "one two three four five six", "\U0001f600é" * 9, "z"]
    rows = multiset_hash.compare_edits(docs(spark, texts)).orderBy("doc_id").collect()
    plain = [t or "" for t in texts]
    for i, (row, text) in enumerate(zip(rows, plain)):
        n = len(text) // 4
        edited = text[: len(text) - n] + plain[(i + 1) % len(plain)][:n]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
    assert rows[0].fingerprint == rows[2].fingerprint != rows[1].fingerprint
    assert rows[4].near_edited == 1


def components(prints, most):
    parent = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if bin(int(a) ^ int(b)).count("1") <= most:
                    parent[i] = parent[j] = min(parent[i], parent[j])
    return parent


@pytest.mark.parametrize("block", [4096, 20])
def test_near_fingerprints_are_linked_like_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = np.random.default_rng(5)
    prints = [int(x) for x in rng.integers(0, 2**62, 40)]
    for _ in range(60):  # chains and a dense group
        prints.append(prints[-1] ^ (1 << int(rng.integers(62))) ^ (1 << int(rng.integers(62))))
    prints = list(dict.fromkeys(prints))
    df = spark.createDataFrame(list(enumerate(prints)), "node long, fingerprint long").checkpoint()
    links = simhash.near_links(df)
    found = {r.node: r.component for r in simhash.connected_components(links).collect()}
    assert [found.get(i, i) for i in range(len(prints))] == components(prints, 3)


def test_every_plan_of_masks_keeps_near_fingerprints():
    rng = np.random.default_rng(1)
    together = np.full((64, 64), 0.25) + np.eye(64) * 0.25
    for n in (10, 10**6, 10**10):
        masks = simhash.plan_masks(together, n, 3)
        for _ in range(300):
            change = sum(1 << int(b) for b in rng.choice(64, 3, replace=False))
            assert any(change & m == 0 for m in masks)


def test_near_duplicates_of_odd_texts(spark):
    long = " ".join(f"word{i}" for i in range(400))
    texts = [None, "", "a", long, long.upper(), long + " end", "other text of its own"]
    rows = simhash.near_duplicate_groups(docs(spark, texts)).orderBy("doc_id").collect()
    assert [r.component_id for r in rows] == [0, 0, 2, 3, 3, 3, 6]
    assert simhash.near_duplicate_groups(docs(spark, texts).limit(0)).count() == 0


def repeated_lines(texts, least):
    """Lines to delete, from all runs of all texts."""
    first, gone = {}, []
    for i, text in enumerate(texts):
        lines, mine = [x.strip(" ") for x in (text or "").split("\n") if x.split()], set()
        for a in range(len(lines)):
            for b in range(a, len(lines)):
                run = tuple(lines[a : b + 1])
                if sum(len(x.split()) for x in run) >= least and first.setdefault(run, (i, a)) != (i, a):
                    mine |= set(range(a, b + 1))
        gone.append(len(mine))
    return gone


@pytest.mark.parametrize("heavy_share", [1000, 5])  # all classes of so few rows are hot, or few
def test_repeated_runs_are_deleted_like_all_runs(spark, monkeypatch, heavy_share):
    monkeypatch.setattr(line_runs, "HEAVY_SHARE", heavy_share)
    rng = np.random.default_rng(3)
    lines = ["a b c", "d", "e f", "g h i j", "k l"]
    texts = [None, "", "\n \n"] + ["\n".join(rng.choice(lines, 7)) for _ in range(25)]
    rows = line_runs.drop_repeated_lines(docs(spark, texts), min_words=8).orderBy("doc_id").collect()
    assert [r.lines_removed for r in rows] == repeated_lines(texts, 8)
    assert rows[0].text is None and rows[2].text == "\n \n" and rows[0].spans == "x"


def test_short_common_lines_stay(spark):
    texts = ["All rights reserved.\n" + f"text {i}" for i in range(5)]
    kept = line_runs.drop_repeated_lines(docs(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in kept] == texts


def test_water_filling_clamps_and_shares_the_rest(spark):
    rows = [("a", 100, 3.0), ("b", 1000, 1.0), ("c", 1000, 2.0), (None, 10, 1.0)]
    sources = spark.createDataFrame(rows, "source string, source_size long, weight double")
    got = {r.source: r.target for r in mixing.water_fill(sources, 1520, 2.0).collect()}
    assert got == pytest.approx({"a": 200, None: 20, "b": 1300 / 3, "c": 2600 / 3})


def test_mix_meets_its_targets(spark):
    texts = ["w " * (i % 7) for i in range(200)] + [None, ""]
    sources = ["s", "t", None, "s"] * 50 + ["s", "t"]
    weights = spark.createDataFrame([("s", 1), ("t", 5), (None, 1)], "source string, weight int")
    mix = mixing.mix_sources(docs(spark, texts, sources), weights, share=1.2)
    rows = mix.orderBy("doc_id").collect()
    assert rows == mix.orderBy("doc_id").collect() and len(rows) == len(texts)
    assert all(r.taken <= 2 * r.size for r in rows)
    for source in ("s", "t", None):
        own = [r for r in rows if r.source == source]
        assert sum(r.taken for r in own) == int(own[0].target)


def test_rows_are_numbered_in_order(spark):
    df = spark.createDataFrame([(x,) for x in [5, None, 3, 3, 9, 1]], "x int")
    rows = ordering.number_rows(df, ["x"]).orderBy("row_index").collect()
    assert [r.row_index for r in rows] == list(range(6))
    assert [r.x for r in rows] == [None, 1, 3, 3, 5, 9]


def test_clauses_decide_what_a_match_means():
    insults = toxicity.ToxicityModel.insults
    ways = {
        "What an idiot.": "plain",
        "You are an idiot.": "aimed",
        "She is not an idiot.": "negated",
        "He said: you fool. They wrote idiot on it.": "reported",
        "I will kill you.": "threat",
    }
    for text, way in ways.items():
        found = toxicity.match_ways(text, insults)
        assert found[toxicity.WAYS.index(way)] > 0 and sum(x > 0 for x in found) == 1, text
    assert toxicity.match_ways(None, insults) == [0] * 5


def test_toxicity_learns_words_from_labels(spark):
    rng = np.random.default_rng(0)
    words = np.array([f"{a}{b}{c}" for a in "bdfg" for b in "aeiou" for c in ("lor", "min", "tak", "sun")])
    texts = [" ".join(rng.choice(words, 40)) + (f" zorg{rng.choice(words)}" if i % 4 == 0 else "") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs(spark, texts), labels)
    rows = toxicity.score_toxicity(docs(spark, [*texts, None, ""]), model).orderBy("doc_id").collect()
    assert [r.toxicity >= 0.5 for r in rows[300:]] == [i % 4 == 0 for i in range(300, 400)] + [False] * 2
    none = toxicity.fit_toxicity(docs(spark, texts), labels.limit(0))
    assert none == toxicity.ToxicityModel()


@pytest.mark.parametrize("bad_labels", [True, False])
def test_quality_is_learnt_without_bad_examples(spark, bad_labels):
    rng = np.random.default_rng(0)
    words = np.array(["river", "stone", "Quiet", "walks", "under", "light", "moved,", "again."])
    good = [" ".join(rng.choice(words, 30)) for _ in range(300)]
    texts = [t.upper().replace(" ", "!! ") if i % 5 == 0 else t for i, t in enumerate(good)]
    rows = [(i, int(i % 5 > 0)) for i in range(200) if bad_labels or i % 5]
    labels = spark.createDataFrame(rows, "doc_id long, quality int")
    model = quality.fit_quality(docs(spark, texts), labels)
    got = quality.score_quality(docs(spark, [*texts, None, ""]), model).orderBy("doc_id").collect()
    assert [r.quality_score >= 0.5 for r in got[200:300]] == [i % 5 > 0 for i in range(200, 300)]
    assert got[300].quality_score == got[301].quality_score


@pytest.mark.parametrize("share", [0.3, 0.8])
def test_share_of_good_text_is_estimated_without_labels_of_bad(share):
    rng = np.random.default_rng(4)
    good = rng.normal(1, 1, (3000, 5))
    bad = rng.normal(-1, 1, (3000, 5))
    mixed = np.where(rng.random(3000)[:, None] < share, rng.normal(1, 1, (3000, 5)), bad)
    assert abs(quality.estimate_share(good, mixed) - share) < 0.06

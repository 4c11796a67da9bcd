"""Token alignment against a plain merge of both tokenizers' offsets."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from panelcast.llm import alignment

SCHEMA = "doc_id long, text string, links string, row int"


def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def offsets(ids, pieces):
    return np.cumsum([len(pieces[i]) for i in ids]).tolist()


def plain_alignment(text, pairs):
    """Groups and links of one text, from the sets of its offsets."""
    if not text:
        return (0, 0, ""), []
    a, b = pairs.a.encode(" " + text, add_special_tokens=False).ids, pairs.b.encode(text)
    spelled = [b"".join(t[i] for i in ids) for t, ids in ((pairs.bytes_a, a), (pairs.bytes_b, b))]
    if spelled != [(" " + text).encode()] * 2:
        return (0, 0, ""), []
    ends_a, ends_b = offsets(a, pairs.bytes_a), offsets(b, pairs.bytes_b)
    groups, links, last = [], [], 0
    for cut in sorted(set(ends_a) & set(ends_b)):
        mine = [[i for i, e in zip(ids, ends) if last < e <= cut] for ids, ends in ((a, ends_a), (b, ends_b))]
        groups.append("|".join(",".join(map(str, side)) for side in mine))
        links.append((mine[0][-1], mine[1][-1]))
        last = cut
    return (len(a), len(b), hashlib.sha256(";".join(groups).encode()).hexdigest()), links


@pytest.mark.parametrize("max_sent", [1 << 20, 3])
def test_alignment_matches_a_plain_merge(spark, max_sent):
    texts = [
        None, "", " ", "  two  spaces ", "tab\tand\nline\n\n end", "a ▁ mark", "<|endoftext|> and <s>",
        "naïve façade \U0001f600 漢字 é", "the cat sat on the mat. The cat sat.", "the cat sat on the mat. The cat sat.",
        "antidisestablishmentarianism " * 400, "x" * 3000, "\x00 \x1c     ﻿", "a \nb",
    ]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    rows = alignment.align_tokenizers(df, *files(), max_sent=max_sent).orderBy("doc_id").collect()
    pairs = alignment.load(*files())
    wanted = [plain_alignment(t, pairs) for t in texts]
    n = Counter(link for _, links in wanted for link in links)
    most = Counter()
    for (_, b), times in n.items():
        most[b] = max(most[b], times)
    for row, ((n_a, n_b, digest), links) in zip(rows, wanted, strict=True):
        assert (row.n_a, row.n_b, row.groups_sha256) == (n_a, n_b, digest), texts[row.doc_id]
        assert row.n_groups == row.n_links == len(links)
        assert row.count_sum == sum(n[x] for x in links)
        assert row.n_best == sum(n[x] == most[x[1]] for x in links)


def test_lanes_find_the_same_links():
    rng = np.random.default_rng(2)
    a = np.unique(rng.integers(1, 900, 400))
    b = np.unique(np.r_[rng.integers(1, 900, 300), a[-1]])
    whole = alignment.merge_ends(a, b, np.array([0]), lane=10**6)
    assert [a[i] for i in whole[0]] == sorted(set(a) & set(b))
    for lane in (1, 7, 64):
        parts = alignment.merge_ends(a, b, np.array([0]), lane)
        assert all((x == y).all() for x, y in zip(whole, parts))


def test_alignment_of_an_empty_table(spark):
    assert alignment.align_tokenizers(spark.createDataFrame([], SCHEMA), *files()).count() == 0

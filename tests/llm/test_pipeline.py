"""Pipeline stages on rows with repeated and missing ids."""

from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def rows(spark, pairs):
    return spark.createDataFrame([(i, t, None, "s", len(t or "")) for i, t in pairs], SCHEMA)


def test_one_near_copy_stays_and_rows_without_id_stay(spark):
    text = " ".join(f"word{i}" for i in range(300))
    pairs = [(7, text), (3, text), (3, text), (9, "another text altogether"), (None, text)]
    kept = corpus_pipeline.drop_near_duplicates(spark, rows(spark, pairs), "")
    assert Counter(r.doc_id for r in kept.collect()) == {3: 1, 9: 1, None: 1}
    assert kept.columns == rows(spark, pairs).columns


def test_mixing_repeats_rows_by_their_share_alone(spark):
    pairs = [(i, "one two three") for i in range(10)] + [(3, "one two three"), (None, "four five"), (11, None)]
    mixed = Counter(r.doc_id for r in corpus_pipeline.mix_sources(spark, rows(spark, pairs), "").collect())
    assert 18 <= sum(mixed.values()) <= 24 and 11 not in mixed
    assert all(n <= 2 for i, n in mixed.items() if i != 3) and 2 <= mixed[3] <= 4
    assert mixed[None] >= 1


def test_stages_take_empty_tables(spark):
    empty = rows(spark, [(1, "x")]).limit(0)
    for stage in (
        corpus_pipeline.drop_repeated_lines,
        corpus_pipeline.drop_near_duplicates,
        corpus_pipeline.mix_sources,
        corpus_pipeline.pack_sequences,
    ):
        assert stage(spark, empty, "").count() == 0

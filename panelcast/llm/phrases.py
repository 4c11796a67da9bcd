"""Collocations: word sequences that occur together more often than their parts suggest.

Phrases are counted by sampling. A sample of the texts proposes the phrases that seem frequent.
One pass over all texts then counts these exactly, and with them their negative border: the
phrases that the sample doesn't propose though it proposes all their parts. A frequent phrase
of the border shows that the sample missed something. Phrases that contain it
are then counted in a further pass, until no frequent phrase is missing.

The proposal is a bitmap of fixed size over hashes of phrases. A phrase that is in it by chance is
counted without need, but never wrongly; with more phrases than bits the first pass counts all.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_COUNT = 10
LONGEST = 3
SAMPLE_SHARE = 0.25
#: Hundredths of a phrase's occurrences inside a longer one that make it a mere part of that.
MOSTLY_INSIDE = 50
TOP = 2000
BITS = 1 << 25
SEPARATORS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(SEPARATORS + b"\t", b"\n" * len(SEPARATORS) + b" ")
# Characters of text that are counted together before their phrases leave Python.
_CHUNK = 1_000_000
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SPACE = pa.scalar(b" ", pa.large_binary())
FIELDS = ["lang", "words", "phrase", "n"]


def _places(hashes: list[np.ndarray]) -> np.ndarray:
    """The bit of each phrase, from the hashes of its words in order."""
    joined = np.zeros(len(hashes[0]), np.uint64)
    for h in hashes:
        joined = (joined ^ h) * _ODD
        joined ^= joined >> np.uint64(31)
    return (joined % np.uint64(BITS)).astype(np.int64)


def _has(bitmap: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bitmap[places >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1


def _word_hashes(lang: str, words: Sequence[bytes]) -> np.ndarray:
    seed = xxhash.xxh32_intdigest(lang)
    return np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words), np.uint64, len(words))


def _words(texts: list[str]) -> tuple[np.ndarray, pa.Array]:
    """The texts' words as numbers, and what they stand for; pieces end with a line feed."""
    joined = "\n".join([*texts, ""]).encode("utf-8", "surrogatepass").lower()
    marked = joined.translate(_PLAIN).replace(b"\n", b" \n ")
    split = pc.split_pattern(pa.array([marked], pa.large_binary()), b" ").values
    coded = split.filter(pc.not_equal(split, b"")).dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary


def _phrases(lang: str, texts: list[str], longest: int, now: np.ndarray | None, before: np.ndarray | None):
    """Distinct phrases as (words of each, bits of each, counts).

    Only phrases whose parts are all in ``now``, but not all in ``before``. ``None`` stands for all
    phrases in ``now``, and for none in ``before``.
    """
    ids, words = _words(texts)
    mark, width = pc.index(words, b"\n").as_py(), np.int64(len(words))
    hashes = _word_hashes(lang, words.to_pylist())
    starts = np.flatnonzero(ids != mark)
    if before is None:
        n = np.bincount(ids, minlength=len(words))
        n[mark] = 0
        every = np.flatnonzero(n)
        yield [words.take(every)], _places([hashes[every]]), n[every]
    for length in range(2, longest + 1):
        starts = starts[ids[starts + length - 1] != mark]  # phrases don't cross the marks
        parts = [ids[starts + i] for i in range(length)]
        known, old = np.ones(len(starts), bool), np.full(len(starts), before is not None)
        for cut in (parts[:-1], parts[1:]):
            if now is not None:
                known &= _has(now, _places([hashes[p] for p in cut]))
            if before is not None:
                old &= _has(before, _places([hashes[p] for p in cut]))
        fresh = known & ~old
        parts = [p[fresh] for p in parts]
        name = parts[0]
        for more in parts[1:-1]:
            name = np.unique(name * width + more, return_inverse=True)[1]
        _, at, n = np.unique(name * width + parts[-1], return_index=True, return_counts=True)
        yield [words.take(p[at]) for p in parts], _places([hashes[p[at]] for p in parts]), n


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[str]]]:
    """Texts of one language, some megabytes at a time."""
    waiting: defaultdict[str, list[str]] = defaultdict(list)
    sizes: defaultdict[str, int] = defaultdict(int)
    for batch in batches:
        for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
            waiting[lang].append(text)
            sizes[lang] += len(text) + 1
            if sizes.get(lang) >= _CHUNK:
                del sizes[lang]
                yield lang, waiting.pop(lang)
    yield from waiting.items()


def _counts(texts: DataFrame, now: np.ndarray, before: np.ndarray | None) -> DataFrame:
    """Exact counts of the phrases that ``now`` asks for, without those of ``before``."""

    send = texts.sparkSession.sparkContext.broadcast
    sent = [None if bitmap is None else send(bitmap) for bitmap in (now, before)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmaps = [None if bitmap is None else bitmap.value for bitmap in sent]
        for lang, some in _chunks(batches):
            for words, _, n in _phrases(lang, some, LONGEST, *bitmaps):
                rows, length = len(n), len(words)
                phrase = pc.binary_join_element_wise(*words, _SPACE) if length > 1 else words[0]
                if length == 1:
                    total = pa.array([n.sum()], pa.int64())
                    yield pa.record_batch([[lang], pa.array([0], pa.int32()), [""], total], FIELDS)
                columns = [pa.repeat(lang, rows), pa.repeat(pa.scalar(length, pa.int32()), rows)]
                text = phrase.cast(pa.large_string()).cast(pa.string())
                yield pa.record_batch([*columns, text, pa.array(n, pa.int64())], FIELDS)

    found = texts.mapInArrow(run, "lang string, words int, phrase string, n long")
    return found.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))


def _proposed(texts: DataFrame) -> DataFrame:
    """The bit (place) and count n of every possible part of a longer phrase."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, some in _chunks(batches):
            for _, places, n in _phrases(lang, some, LONGEST - 1, None, None):
                yield pa.record_batch([pa.array(places), pa.array(n, pa.int64())], ["place", "n"])

    return texts.mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))


def _missing(phrases: DataFrame) -> DataFrame:
    """The bit (place) of every phrase that can be part of a longer one."""

    def places(lang: pd.Series, phrase: pd.Series) -> pd.Series:
        words = phrase.map(lambda p: p.encode("utf-8", "surrogatepass").split(b" "))
        out = pd.Series(0, phrase.index)
        for _, rows in words.groupby([lang, words.map(len)]).groups.items():
            by_place = zip(*words[rows])
            out[rows] = _places([_word_hashes(lang[rows[0]], some) for some in by_place])
        return out

    parts = phrases.where(F.col("words").between(1, LONGEST - 1))
    return parts.select(F.pandas_udf(places, "long")("lang", "phrase").alias("place"))


def _bitmap(places: DataFrame) -> np.ndarray:
    """A bit for each place; the size doesn't depend on their number."""
    bit = F.expr("shiftleft(1L, cast(place & 63 AS int))")
    masks = places.groupBy(F.shiftright("place", 6).alias("at")).agg(F.bit_or(bit).alias("mask"))
    found = masks.toPandas()
    out = np.zeros(BITS // 64, "<i8")
    out[found["at"].to_numpy(np.int64)] = found["mask"].to_numpy(np.int64)
    return out.view(np.uint8)


def phrase_counts(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    min_count: int = MIN_COUNT,
    sample_share: float = SAMPLE_SHARE,
) -> DataFrame:
    """lang, words, phrase and n of every phrase of up to three words that occurs ``min_count`` times.

    The row with 0 words counts all words of a language. Counts are exact whatever the
    sample holds. A null language is ``und``.
    """
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    texts = docs.where(F.col(text_col).isNotNull()).select(lang.alias("lang"), F.col(text_col).alias("text"))
    frequent = (F.col("words") == 0) | (F.col("n") >= min_count)
    sampled = _proposed(texts.sample(sample_share, seed=1))
    now = _bitmap(sampled.where(F.col("n") >= max(1, int(min_count * sample_share))))
    counts = _counts(texts, now, None).where(frequent).checkpoint()
    fresh = counts
    while True:
        more = now | _bitmap(_missing(fresh))
        if (more == now).all():
            return counts
        fresh = _counts(texts, more, now).where(frequent).checkpoint()
        counts, now = counts.union(fresh), more


def _cut(phrase: Column, at: int) -> list[Column]:
    words = F.split(phrase, " ")
    return [
        F.array_join(F.slice(words, 1, at), " "),
        F.array_join(F.slice(words, F.lit(at + 1), F.size(words) - at), " "),
    ]


def association(a: Column, l: Column, r: Column) -> Column:
    """a * a / (l * r) in millionths, rounded down.

    The product of the counts can pass 64 bits, so it is made of whole decimals.
    """
    a, l, r = (x.cast("decimal(15, 0)") for x in (a, l, r))
    return F.call_function("div", F.lit(1000000).cast("decimal(7, 0)") * a * a, l * r)


def collocations(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    min_count: int = MIN_COUNT,
    top: int = TOP,
    sample_share: float = SAMPLE_SHARE,
) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score of each language's first ``top`` phrases.

    Words are separated by spaces and tabs, A to Z count as lower case, and phrases don't
    cross ``. , ; : ! ?`` or line ends. A phrase with count a is cut where its parts, with counts l
    and r, explain it best: at the least a * a / (l * r), which is the score, in millionths, rounded
    down. Phrases that mostly stand inside a longer one are left out. Ties go to the
    more frequent phrase, then by code point. n counts the language's words. Null and empty
    texts have no phrases; repeated rows count each time; an empty table gives an empty result.
    """
    counts = phrase_counts(docs, text_col, lang_col, min_count, sample_share).checkpoint()
    phrases = counts.where("words >= 2").select("lang", "words", "phrase", F.col("n").alias("a"))
    parts = counts.where("words >= 1").select("lang", F.col("phrase").alias("part"), F.col("n").alias("f"))
    cuts = F.array(
        *[
            F.struct(F.lit(k).alias("cut"), F.lit(side).alias("side"), part.alias("part"))
            for k in range(1, LONGEST)
            for side, part in enumerate(_cut(F.col("phrase"), k))
        ]
    )
    cut = (
        phrases.select("*", F.inline(F.filter(cuts, lambda c: c["cut"] < F.col("words"))))
        .join(parts, ["lang", "part"])
        .groupBy("lang", "phrase", "a", "cut")
        .agg(
            F.max(F.when(F.col("side") == 0, F.col("f"))).alias("l"),
            F.max(F.when(F.col("side") == 1, F.col("f"))).alias("r"),
        )
    )
    score = association(F.col("a"), F.col("l"), F.col("r"))
    best = F.min(F.struct(score.alias("score"), "cut", "l", "r"))
    scored = cut.groupBy("lang", "phrase", "a").agg(best.alias("best"))
    inner = F.array(_cut(F.col("phrase"), 1)[1], _cut(F.col("phrase"), 2)[0])
    longer = (
        phrases.where("words > 2")
        .select("lang", F.col("a").alias("longer"), F.explode(inner).alias("phrase"))
        .groupBy("lang", "phrase")
        .agg(F.max("longer").alias("longer"))
    )
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < MOSTLY_INSIDE * F.col("a"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    total = counts.where("words = 0").select("lang", "n")
    return (
        kept.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .join(total, "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")
    )

"""Order-independent document fingerprints that allow insertion and deletion.

Every paragraph is hashed to a wide vector, and a document's fingerprint is
the sum of its paragraphs' vectors, each lane modulo a power of two. Equal
multisets of paragraphs have equal fingerprints in any order, and a paragraph
is added or taken out by adding or subtracting its vector. The vector has two parts:

- seal lanes, hashed from the whole paragraph, which tell unequal texts apart;
- sketch lanes, each counting the paragraph's word groups whose hash sets one
  bit. Their agreement estimates how much two documents share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.expressions import bound
from panelcast.llm.ordering import number_rows

SEAL_LANES = 8
SKETCH_LANES = 128
_SEAL_MOD = 1 << 32
_SKETCH_MOD = 1 << 16
# Two sketch lanes share a long, 32 bits apart.
_PAIR = (1 << 32) + 1

_WORD = r"[^\x20\x09-\x0D]++"
#: The unit of the sketch: a word with up to two that follow it. One starts at every word, so
#: that an inserted or deleted word changes only the groups around it.
WORD_GROUP = rf"(?=({_WORD}(?:[\x20\x09-\x0D]++{_WORD}){{0,2}})){_WORD}"


def fingerprint_vectors(texts: DataFrame, keys: list[str], text_col: str) -> DataFrame:
    """One row per key with ``units``, ``seal`` and ``sketch``.

    Rows with equal keys (nulls are equal) count as parts of one document, and
    their vectors add up. Null texts count as empty. An empty text has one
    empty paragraph and no word groups.
    """
    paragraph = F.explode(F.split(F.coalesce(F.col(text_col), F.lit("")), "\n", -1))
    groups = F.regexp_extract_all("_paragraph", F.lit(WORD_GROUP), F.lit(1))
    units = (
        texts.select(*keys, paragraph.alias("_paragraph"))
        # The paragraph itself comes first, then its word groups.
        .select(*keys, F.posexplode(F.concat(F.array("_paragraph"), groups)).alias("_i", "_unit"))
        .select(
            *keys,
            (F.col("_i") == 0).alias("_whole"),
            F.xxhash64("_unit").alias("_a"),
            F.xxhash64("_unit", F.lit(1)).alias("_b"),
        )
    )
    whole = F.col("_whole")
    seal = [
        F.sum(F.when(whole, F.xxhash64("_a", "_b", F.lit(j)).bitwiseAND(_SEAL_MOD - 1)).otherwise(0))
        for j in range(SEAL_LANES)
    ]
    sketch = [
        F.sum(F.when(whole, 0).otherwise(F.shiftright(h, j).bitwiseAND(_PAIR)))
        for h in ("_a", "_b")
        for j in range(32)
    ]
    summed = units.groupBy(*keys).agg(
        F.sum(F.when(whole, 0).otherwise(1)).alias("units"),
        *[x.alias(f"_seal{j}") for j, x in enumerate(seal)],
        *[x.alias(f"_sketch{j}") for j, x in enumerate(sketch)],
    )
    pairs = [F.col(f"_sketch{j}") for j in range(len(sketch))]
    return summed.select(
        *keys,
        "units",
        F.array(*[F.col(f"_seal{j}") % _SEAL_MOD for j in range(SEAL_LANES)]).alias("seal"),
        F.array(
            *[x.bitwiseAND(_SEAL_MOD - 1) for x in pairs], *[F.shiftright(x, 32) for x in pairs]
        ).alias("sketch"),
    )


def _changed(prints: DataFrame, texts: DataFrame, keys: list[str], text_col: str, sign: int) -> DataFrame:
    """``prints`` with the vectors of the paragraphs in ``texts`` added ``sign`` times."""
    own = [F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)]
    change = fingerprint_vectors(texts, keys, text_col).select(
        *own, F.struct("units", "seal", "sketch").alias("_change")
    )
    same = F.lit(True)
    for i, k in enumerate(keys):
        same = same & prints[k].eqNullSafe(change[f"_key{i}"])

    def lanes(name: str) -> Column:
        moved = F.zip_with(name, f"_change.{name}", lambda a, b: F.pmod(a + sign * b, F.lit(_SEAL_MOD)))
        return F.coalesce(moved, F.col(name))

    units = F.col("units") + sign * F.coalesce(F.col("_change.units"), F.lit(0))
    return (
        prints.join(change, same, "left")
        .withColumns({"units": units, "seal": lanes("seal"), "sketch": lanes("sketch")})
        .select(*prints.columns)
    )


def insert_paragraphs(
    prints: DataFrame, texts: DataFrame, keys: list[str], text_col: str = "text"
) -> DataFrame:
    """Stored fingerprints after the paragraphs of ``texts`` were added to their documents.

    ``prints`` comes from ``fingerprint_vectors``; only the new paragraphs are read. Documents
    without a change keep their fingerprint, and changes without a document are ignored. A null or
    empty text is one empty paragraph.
    """
    return _changed(prints, texts, keys, text_col, 1)


def delete_paragraphs(
    prints: DataFrame, texts: DataFrame, keys: list[str], text_col: str = "text"
) -> DataFrame:
    """Stored fingerprints after the paragraphs of ``texts`` were taken out; else like inserting.

    The paragraphs must be in their documents: a fingerprint can't tell whether they are.
    """
    return _changed(prints, texts, keys, text_col, -1)


def fingerprint_text(seal: Column, sketch: Column) -> Column:
    """The fingerprint as lower-case hexadecimal digits."""

    def digits(lanes: Column, mod: int) -> Column:
        width = len(f"{mod - 1:x}")
        return F.array_join(
            F.transform(lanes, lambda x: F.lpad(F.lower(F.hex(x % mod)), width, "0")), ""
        )

    return F.concat(digits(seal, _SEAL_MOD), digits(sketch, _SKETCH_MOD))


def direction(units: Column, sketch: Column) -> Column:
    """The sketch's direction as one byte for each lane; zeros without word groups."""
    centred = F.transform(sketch, lambda lane: 2 * lane - units)

    def scaled(lanes: Column) -> Column:
        most = F.greatest(F.array_max(lanes), -F.array_min(lanes), F.lit(1))
        return F.transform(lanes, lambda x: F.round(127 * x / most).cast("tinyint"))

    return bound(centred, scaled)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common word groups, 0 to 1, from two directions.

    It is their cosine, with a standard error of about 0.09.
    """

    def product(x: Column, y: Column) -> Column:
        terms = F.zip_with(x, y, lambda p, q: p.cast("double") * q)
        return F.aggregate(terms, F.lit(0.0), lambda s, v: s + v)

    size = F.sqrt(product(a, a) * product(b, b))
    cosine = F.when(size > 0, product(a, b) / size).otherwise(0.0)
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), cosine))


def successors(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``next_id`` and the text's code points; the last is followed by the first."""
    slim = docs.select(
        F.col(id_col).alias("doc_id"),
        F.length(F.coalesce(F.col(text_col), F.lit(""))).cast("long").alias("n_chars"),
    )
    numbered = number_rows(slim, ["doc_id"])
    total = max(1, numbered.count())
    return (
        numbered.withColumn("_next", (F.col("row_index") + 1) % total)
        .join(
            numbered.select(F.col("row_index").alias("_next"), F.col("doc_id").alias("next_id")),
            "_next",
        )
        .select("doc_id", "next_id", "n_chars")
    )


def edited_texts(docs: DataFrame, links: DataFrame) -> DataFrame:
    """Each text with its last quarter replaced by the start of the next document's.

    ``docs`` has doc_id and text; ``links`` comes from ``successors``. Both
    joins shuffle the texts by doc_id in the same way, so Spark does it once.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    heads = texts.join(
        links.select(
            F.col("next_id").alias("doc_id"),
            F.col("doc_id").alias("_for"),
            F.floor(F.col("n_chars") / 4).cast("int").alias("_quarter"),
        ),
        "doc_id",
    ).select(
        F.col("_for").alias("doc_id"),
        F.substring("text", F.lit(1), F.col("_quarter")).alias("_head"),
    )
    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    kept = F.substring("text", F.lit(1), n - quarter)
    return texts.join(heads, "doc_id").select(
        "doc_id",
        n.cast("long").alias("n_chars"),
        "text",
        F.concat(kept, "_head").alias("edited"),
    )


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and its edited form, and compare them with the next document.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next. ``docs`` needs doc_id and text; other columns
    are ignored. Null texts count as empty. Rows that share a doc_id count as
    parts of one document; rows without one have no place in the order and are left out. An empty
    table gives an empty result.
    """
    links = successors(docs.where("doc_id IS NOT NULL"))
    keys = ["doc_id", "n_chars", "edited_sha256"]
    both = (
        edited_texts(docs, links)
        .withColumn("edited_sha256", F.sha2("edited", 256))
        .select(*keys, F.posexplode(F.array("text", "edited")).alias("version", "body"))
    )
    version = F.struct(
        "version",
        F.unhex(fingerprint_text(F.col("seal"), F.col("sketch"))).alias("print"),
        direction(F.col("units"), F.col("sketch")).alias("way"),
    )
    # The texts are partitioned by doc_id here, so neither sum shuffles.
    compared = (
        fingerprint_vectors(both, [*keys, "version"], "body")
        .groupBy(*keys)
        .agg(F.array_sort(F.collect_list(version)).alias("_both"))
        .select(
            *keys,
            F.col("_both")[0]["print"].alias("_own"),
            F.col("_both")[1]["print"].alias("_edited"),
            F.col("_both")[0]["way"].alias("_way"),
            F.when(F.col("_both")[0]["print"] == F.col("_both")[1]["print"], 1.0)
            .otherwise(likeness(F.col("_both")[0]["way"], F.col("_both")[1]["way"]))
            .alias("near_edited"),
        )
        .checkpoint()
    )
    following = (
        compared.select(F.col("doc_id").alias("next_id"), F.xxhash64("_own").alias("_next"), "_way")
        .join(links.select("doc_id", "next_id"), "next_id")
        .select("doc_id", "_next", F.col("_way").alias("_next_way"))
    )
    return compared.join(following, "doc_id").select(
        *keys,
        F.lower(F.hex("_own")).alias("fingerprint"),
        F.lower(F.hex("_edited")).alias("edited_fingerprint"),
        "near_edited",
        F.when(F.xxhash64("_own") == F.col("_next"), 1.0)
        .otherwise(likeness(F.col("_way"), F.col("_next_way")))
        .alias("near_next"),
    )

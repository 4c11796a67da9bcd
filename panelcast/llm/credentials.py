"""Find credentials in texts, and link the parts of multipart credentials.

Three kinds of secret are certain enough to report on their own: a value
assigned to a telling name, an access key id, and a long hexadecimal run. The
parts of a multipart credential (account identifier, opaque secret, endpoint)
are weak evidence alone. They are joined as intervals: a weak part is reported
only when its complements share its scope. That is its block, which blank lines end, however
long and on however many lines, and ``reach`` code points around the part, which may lie
in the next block. One sorted sweep in each direction finds the nearest complements, so
time grows in proportion to the parts.

All of it is column expressions on one row: no row leaves its task, so neither
hot sources nor repeated documents matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.expressions import bound

ASSIGNED = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
#: Kinds reported on their own, in the order in which ties are listed.
CERTAIN = {
    "assign": ASSIGNED,
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
}
MIN_ASSIGNED = 12

ENDPOINT = r"(?:https?|ftps?|wss?|s3|amqps?|redis|mysql|postgres(?:ql)?|mongodb(?:\+srv)?)://[^\s\"'<>]+"
IDENTIFIER = (
    r"(?:access[_-]?key[_-]?id|(?:client|account|user|tenant|access)[_-]?(?:id|name)?)"
    r"[\"']?\x20*[:=]\x20*[\"']?"
    r"[A-Za-z0-9@._-]{3,}"
)
OPAQUE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}+={0,2}"
#: Parts that count only beside their complements.
WEAK = rf"(?i)(?:{ENDPOINT}|{IDENTIFIER}|{OPAQUE})"
KINDS = [*CERTAIN, "identifier", "secret", "endpoint"]

REACH = 200
BLANK_LINES = r"\n\s*\n"
_BLANK = len(KINDS)
#: Kinds that each lane of the sweep follows.
LANES = {"blank": (_BLANK,), "identifier": (1, 3), "secret": (0, 2, 4), "certain": (0, 1, 2)}
_NONE = -(2**31) + 1
_BLOCK = 512


def _running(lengths: Column) -> Column:
    """Start of each hit of one block, and where the block ends, counted from its first gap."""
    start = F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<int>)").alias("starts"))
    return F.aggregate(
        lengths,
        start,
        lambda acc, x: F.struct(
            (acc["at"] + x["gap"] + x["own"]).alias("at"),
            F.concat(acc["starts"], F.array(acc["at"] + x["gap"])).alias("starts"),
        ),
    )


def _starts(lengths: Column) -> Column:
    """Start of each hit, summed within blocks and then over them: fast for very many hits."""
    last = F.floor((F.size(lengths) - 1) / _BLOCK).cast("int")
    blocks = F.transform(
        F.sequence(F.lit(0), last),
        lambda b: _running(F.slice(lengths, b * _BLOCK + 1, F.lit(_BLOCK))),
    )

    def shifted(blocks: Column) -> Column:
        gaps = F.transform(blocks, lambda b: F.struct(b["at"].alias("gap"), F.lit(0).alias("own")))
        return F.flatten(
            F.zip_with(
                blocks,
                _running(gaps)["starts"],
                lambda b, end: F.transform(b["starts"], lambda s: s + end - b["at"]),
            )
        )

    return bound(blocks, shifted)


def _hits(text: Column, pattern: str, kind: int) -> Column:
    """All leftmost, non-overlapping matches as (start, kind, end, found), in code points.

    The texts between the matches give their places.
    """

    def placed(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
        lengths = F.zip_with(
            gaps,
            found,
            lambda gap, hit: F.struct(F.length(gap).alias("gap"), F.length(hit).alias("own")),
        )
        hits = F.zip_with(
            bound(lengths, _starts),
            found,
            lambda s, hit: F.struct(
                s.alias("start"),
                F.lit(kind).alias("kind"),
                (s + F.length(hit)).alias("end"),
                hit.alias("found"),
            ),
        )
        return F.when(F.size(found) > 0, hits)

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.expr("CAST(array() AS array<struct<start: int, kind: int, end: int, found: string>>)")
    return F.coalesce(bound(found, placed), none)


def _weak_kind(hit: Column) -> Column:
    """3 identifier, 4 secret, 5 endpoint; null for an opaque run that is no likely secret."""
    return (
        F.when(hit.rlike(f"(?i)^(?:{ENDPOINT})"), 5)
        .when(hit.rlike(f"(?i)^(?:{IDENTIFIER})"), 3)
        .when(hit.rlike("[0-9]") & hit.rlike("[a-z]") & hit.rlike("[A-Z]"), 4)
    )


def _slim(hits: Column) -> Column:
    return F.transform(
        hits, lambda x: F.struct(x["start"], x["kind"].cast("int").alias("kind"), x["end"])
    )


def _furthest(places: Column) -> Column:
    """Running maxima of every lane, block by block: fast for very many parts."""
    # A text without blank lines is one block, and still reaches further than a missing part.
    least = F.struct(*[F.lit(_NONE + (lane == "blank")).alias(lane) for lane in LANES])
    lanes = ", ".join(f"{lane}: int" for lane in LANES)

    def none(kind: str) -> Column:
        return F.expr(f"CAST(array() AS {kind})")

    def within(top: Column, block: Column) -> Column:
        def step(acc: Column, x: Column) -> Column:
            higher = F.struct(*[F.greatest(acc["top"][k], x[k]).alias(k) for k in LANES])
            return bound(
                higher,
                lambda h: F.struct(h.alias("top"), F.concat(acc["all"], F.array(h)).alias("all")),
            )

        start = F.struct(top.alias("top"), none(f"array<struct<{lanes}>>").alias("all"))
        return F.aggregate(block, start, step)

    def over(acc: Column, at: Column) -> Column:
        block = F.slice(places, at * _BLOCK + 1, F.lit(_BLOCK))
        return bound(
            within(acc["top"], block),
            lambda done: F.struct(
                done["top"].alias("top"), F.concat(acc["all"], F.array(done["all"])).alias("all")
            ),
        )

    blocks = F.sequence(F.lit(0), F.floor((F.size(places) - 1) / _BLOCK).cast("int"))
    start = F.struct(least.alias("top"), none(f"array<array<struct<{lanes}>>>").alias("all"))
    return F.flatten(F.aggregate(blocks, start, over)["all"])


def _swept(marks: Column) -> Column:
    """Each mark with the furthest end up to it and the nearest start from it on, by lane.

    Starts are negated, so that the nearest is the highest.
    """

    def places(marks: Column, edge) -> Column:
        return F.transform(
            marks,
            lambda x: F.struct(
                *[
                    F.when(x["kind"].isin(*kinds), edge(x))
                    .otherwise(_NONE + (lane == "blank"))
                    .alias(lane)
                    for lane, kinds in LANES.items()
                ]
            ),
        )

    before = bound(places(marks, lambda x: x["end"]), _furthest)
    after = bound(places(F.reverse(marks), lambda x: -x["start"]), _furthest)
    return F.arrays_zip(marks.alias("part"), before.alias("before"), F.reverse(after).alias("after"))


def _complete(x: Column, reach: int) -> Column:
    """Whether a part is certain, or weak with its complements in its scope."""
    part, before, after = x["part"], x["before"], x["after"]

    def near(lane: str) -> Column:
        return (before[lane] >= F.least(before["blank"], part["start"] - reach)) | (
            after[lane] >= F.least(after["blank"], -part["end"] - reach)
        )

    overlaps = (before["certain"] > part["start"]) | (after["certain"] > -part["end"])
    complements = (
        F.when(part["kind"] == 3, near("secret"))
        .when(part["kind"] == 4, near("identifier"))
        .otherwise(near("identifier") & near("secret"))
    )
    return (part["kind"] < 3) | ((part["kind"] < _BLANK) & complements & ~overlaps)


def credential_spans(
    docs: DataFrame, text_col: str = "text", reach: int = REACH, name: str = "spans"
) -> DataFrame:
    """Add an array of (start, kind, end) spans to every row of ``docs``.

    ``start`` and ``end`` count code points, ``end`` exclusive; ``kind`` indexes
    ``KINDS``; spans are ordered by start, then kind. An identifier needs a
    secret in its scope, a secret an identifier, an endpoint both; assigned values
    and hexadecimal runs count as secrets, access keys as identifiers. Weak
    parts that overlap a certain span are left out. Null and empty texts have
    no spans; repeated rows each keep theirs. Other columns stay as they are; a column
    called ``name`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    kinds = list(CERTAIN.values())
    certain = [_hits(text, pattern, k) for k, pattern in enumerate(kinds)]
    certain[0] = F.filter(
        certain[0],
        lambda x: F.length(F.regexp_extract(x["found"], ASSIGNED, 2)) >= MIN_ASSIGNED,
    )
    weak = F.filter(
        F.transform(
            _hits(text, WEAK, 3), lambda x: x.withField("kind", _weak_kind(x["found"]))
        ),
        lambda x: x["kind"].isNotNull(),
    )
    # The text is kept apart, as ``name`` may be its column.
    parts = docs.withColumns(
        {"_scanned": text, name: F.array_sort(_slim(F.concat(*certain, weak)))}
    )
    spans = F.col(name)

    def linked(marks: Column) -> Column:
        found = F.filter(_swept(marks), lambda x: _complete(x, reach))
        return F.transform(found, lambda x: x["part"])

    has_weak = F.exists(spans, lambda x: x["kind"] >= 3)
    marks = F.array_sort(F.concat(spans, _slim(_hits(F.col("_scanned"), BLANK_LINES, _BLANK))))
    return parts.withColumn(name, F.when(has_weak, bound(marks, linked)).otherwise(spans)).drop(
        "_scanned"
    )


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(
            spans,
            lambda x: F.concat_ws(
                ":", F.get(names, x["kind"]), x["start"].cast("string"), x["end"].cast("string")
            ),
        ),
        ",",
    )


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == KINDS.index(kind))).cast("long")

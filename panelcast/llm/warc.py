"""Write pages as WARC records, and read archives by verified record boundaries.

Archives are split wherever the magic words ``WARC/1.0`` stand, by any number
of tasks. Each piece may start a record: if it has a header, it says where the next
record starts. But the magic words also occur within payloads. So records are told by pointer
jumping from the start of the file: only those that the chain of successors reaches are real,
and the pieces between two of them belong to the first.

Files are written and read by Spark alone, so they can be in any store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.expressions import bound

MAGIC = "WARC/1.0\r\n"
BREAK = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "1970-01-01T00:00:00Z"
#: Keys that are broadcast at most; more are joined by a shuffle.
MAX_BROADCAST = 100_000
JUMPS_PER_TASK = 500_000
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 as 32 base32 characters: five bits each, from 40 bits at a time."""

    def letters(digest: Column) -> Column:
        parts = [F.conv(F.substring(digest, 10 * i + 1, 10), 16, 10).cast("long") for i in range(4)]
        return F.array(*parts)

    def letter(part: Column, place: int) -> Column:
        at = F.shiftright(part, 35 - 5 * place).bitwiseAND(31) + 1
        return F.substring(F.lit(_BASE32), at.cast("int"), F.lit(1))

    parts = bound(F.sha1(payload), letters)
    eights = F.transform(parts, lambda p: F.concat(*[letter(p, j) for j in range(8)]))
    return F.array_join(eights, "")


def _sent(keys: DataFrame) -> DataFrame:
    """Checkpointed ``keys``, broadcast if they are few, so that the payloads needn't be shuffled."""
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST else keys


def records(pages: DataFrame) -> DataFrame:
    """``record``: each page of (page_id, url, html) as a WARC record without its last break.

    Of pages with equal html, the one with the largest id is a response and the others revisit it.
    Null html counts as empty; null ids stay responses. Line ends in a url become blanks.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    slim = pages.select("page_id", F.sha1("html").alias("_digest"))
    shared = slim.groupBy("_digest").agg(F.max("page_id").alias("_origin"), F.count("*").alias("_n"))
    revisits = (
        slim.join(shared.where("_n > 1"), "_digest")
        .where("page_id < _origin")
        .select("page_id", "_origin")
        .distinct()
        .checkpoint()
    )
    joined = pages.join(_sent(revisits), "page_id", "left")
    again = F.col("_origin").isNotNull()
    html = F.col("html")
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length(html).cast("string"),
        F.lit(BREAK),
    )
    block = F.concat(http, F.when(again, "").otherwise(html))
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", " ")
    head = [
        F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.lit(f"WARC-Date: {DATE}"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), base32_sha1(html)),
        F.when(again, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("_origin").cast("string"), F.lit(">"))),
        F.when(again, F.lit(f"WARC-Profile: {PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    return joined.select(
        F.concat(F.lit(MAGIC), F.concat_ws("\r\n", *head), F.lit(BREAK), block).alias("record")
    )


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``pages`` as WARC files into the new folder ``path``."""
    records(pages).write.option("lineSep", BREAK).text(path)


def _header(content: Column, name: str, value: str = r"([^\r\n]*)") -> Column:
    found = F.regexp_extract(F.substring_index(content, BREAK, 1), rf"(?im)^{name}: *{value}", 1)
    return F.when(found != "", found)


def _with_fields(df: DataFrame, content: str) -> DataFrame:
    """Add what a record says, from all that follows its magic words."""
    again = F.col("record_type") == "revisit"
    size = _header(F.col(content), "Content-Length", r"(\d+)").cast("int")
    start = F.octet_length(F.substring_index(content, BREAK, 1)) + len(BREAK) + 1
    stated = F.regexp_extract("_http", r"(?im)^Content-Length: *(\d+)", 1)
    digest = F.regexp_replace("_stated_digest", "^sha1:", "")
    return (
        df.withColumns(
            {
                "record_type": _header(F.col(content), "WARC-Type"),
                "record_id": _header(F.col(content), "WARC-Record-ID"),
                "refers_to": _header(F.col(content), "WARC-Refers-To"),
                "_stated_digest": _header(F.col(content), "WARC-Payload-Digest"),
                "_block": F.substring(F.col(content).cast("binary"), start, size),
            }
        )
        .withColumn("_http", F.substring_index(F.col("_block").cast("string"), BREAK, 1))
        .withColumn(
            "_payload",
            F.expr(f"substring(_block, octet_length(_http) + {len(BREAK) + 1})"),
        )
        .withColumn(
            "payload_bytes",
            F.when(again, F.when(stated != "", stated).cast("long")).otherwise(
                F.octet_length("_payload").cast("long")
            ),
        )
        .withColumn("payload_digest", F.when(again, digest).otherwise(base32_sha1(F.col("_payload"))))
        .drop("_stated_digest", "_block", "_http", "_payload")
    )


def _reached(candidates: DataFrame) -> DataFrame:
    """The candidates (file, at, next) that the chain from each file's start reaches.

    Each round doubles both the jumps and the length of the chain that is known.
    """
    # The tables are slim, so a task takes many rows instead of leaving many small files.
    parts = 1 + candidates.count() // JUMPS_PER_TASK
    jumps = candidates.select("file", "at", "next")
    known = candidates.where("at = 0").select("file", "at").coalesce(parts).checkpoint()
    while True:
        further = known.join(jumps, ["file", "at"]).select("file", F.col("next").alias("at"))
        more = further.coalesce(parts).checkpoint()
        if more.isEmpty():
            return candidates.join(known.distinct(), ["file", "at"])
        known = known.union(more).coalesce(parts).checkpoint()
        ahead = jumps.select("file", F.col("at").alias("next"), F.col("next").alias("_next"))
        jumps = jumps.join(ahead, ["file", "next"]).select("file", "at", F.col("_next").alias("next"))
        jumps = jumps.coalesce(parts).checkpoint()


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the WARC files in ``path``.

    Returns file, at (its first byte), record_type, record_id, refers_to, payload_bytes and
    payload_digest, as read from the payload, or as stated by a revisit. A chain ends at a
    damaged header, and nothing after that is returned.
    """
    raw = spark.read.option("lineSep", MAGIC).text(path)
    head = F.substring_index("value", BREAK, 1)
    size = _header(F.col("value"), "Content-Length", r"(\d+)").cast("long")
    pieces = _with_fields(
        raw.select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_row"),
            F.octet_length("value").cast("long").alias("_size"),
            (F.octet_length(head) + 2 * len(BREAK) + len(MAGIC) + size).alias("_length"),
            F.xxhash64("value").alias("_hash"),
            "value",
        ),
        "value",
    ).drop("value").checkpoint()
    in_split = Window.partitionBy("file", "_split").orderBy("_row")
    splits = pieces.groupBy("file", "_split").agg(F.sum(F.col("_size") + len(MAGIC)).alias("_sum"))
    before = Window.partitionBy("file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("file", "_split", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    until = F.sum(F.col("_size") + len(MAGIC)).over(in_split)
    # A piece follows its magic words, but for what stands before the first ones in a file.
    placed = (
        pieces.withColumn("_until", until)
        .join(starts, ["file", "_split"])
        .withColumn("at", F.col("_start") + F.col("_until") - F.col("_size") - 2 * len(MAGIC))
        .withColumn("end", F.col("at") + F.col("_size") + len(MAGIC))
        .withColumn("next", F.col("at") + F.col("_length"))
        .where("at >= 0")
        .drop("_split", "_row", "_start", "_until")
        .checkpoint()
    )
    found = _reached(placed.where("next IS NOT NULL")).checkpoint()
    fields = ["record_type", "record_id", "refers_to", "payload_bytes", "payload_digest"]
    whole = found.where("next <= end").select("file", "at", *fields)
    broken = found.where("next > end")
    if broken.isEmpty():
        return whole
    return whole.unionByName(_joined(raw, placed, broken).select(*whole.columns))


def _joined(raw: DataFrame, placed: DataFrame, broken: DataFrame) -> DataFrame:
    """Records whose payload holds magic words, put together from their pieces.

    The pieces' texts are read again and found by their hash and size.
    """
    broken = broken.select("file", F.col("at").alias("_owner"), F.col("next").alias("_end"))
    marked = placed.join(
        broken.select("file", F.col("_owner").alias("at"), F.struct("_owner", "_end").alias("_mark")),
        ["file", "at"],
        "left",
    )
    owner = F.last("_mark", ignorenulls=True).over(Window.partitionBy("file").orderBy("at"))
    parts = (
        marked.select("file", "at", "_hash", "_size", owner.alias("_of"))
        .where(F.col("at") < F.col("_of")["_end"])
    )
    texts = raw.select(
        F.xxhash64("value").alias("_hash"), F.octet_length("value").cast("long").alias("_size"), "value"
    )
    wanted = parts.select("_hash", "_size").distinct().checkpoint()
    texts = texts.join(_sent(wanted), ["_hash", "_size"], "left_semi").dropDuplicates(["_hash", "_size"])
    content = F.array_join(
        F.transform(F.array_sort(F.collect_list(F.struct("at", "value"))), lambda x: x["value"]), MAGIC
    )
    joined = (
        parts.join(texts, ["_hash", "_size"])
        .groupBy("file", F.col("_of")["_owner"].alias("_first"))
        .agg(content.alias("_content"))
    )
    return _with_fields(joined.withColumnRenamed("_first", "at"), "_content").drop("_content")

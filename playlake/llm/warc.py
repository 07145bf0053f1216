"""Deduplicated web archives: writing WARC files with revisit records, and reading them back.

Payloads are compared by SHA-1 digest. Only headers (page, digest, length) are
gathered by digest; of equal payloads of at least `MIN_REVISIT_BYTES` the page
with the largest id is stored as a response, and the others become revisit
records that refer to it. Each page row then meets its group's small header
row, the groups being spread over `SPREAD` keys so that a very common payload
isn't one task's work.

Every record starts with the version line and the id of its archive's warcinfo
record. As that id is new for each archive, no payload can contain this line
pair, so Spark can cut the files into records at exactly these places. Each
file is compressed as a whole and read by one task.

Defined results: a null payload is empty; a null URL is empty, and line breaks
in URLs are percent-encoded; a null page id is kept as null and never chosen
over others; rows that repeat both id and payload are all responses; an empty
table gives an archive with only its warcinfo record; other columns are
ignored.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_REVISIT_BYTES = 1000
SPREAD = 32
VERSION = "WARC/1.1\r\n"
_GAP = "\r\n\r\n"
_BASE32_DIGITS, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def to_base32(hex_digest: Column) -> Column:
    """Base32 text, the usual form in archives, of a SHA-1 digest in hex."""
    parts = [F.lpad(F.conv(F.substring(hex_digest, 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*parts), _BASE32_DIGITS, _BASE32)


def from_base32(digest: Column) -> Column:
    """Lower-case hex of a SHA-1 digest in base32."""
    digits = F.translate(digest, _BASE32, _BASE32_DIGITS)
    return F.lower(F.concat(*(F.lpad(F.conv(F.substring(digits, 1 + 8 * k, 8), 32, 16), 10, "0") for k in range(4))))


def resolve_duplicates(pages: DataFrame) -> DataFrame:
    """`pages` (page_id, url, payload) with payload_digest, payload_bytes and refers_to.

    refers_to is the id of the page that holds the payload, or null where the page holds its own.
    """
    text = F.coalesce("payload", F.lit(""))
    headed = pages.select(
        "page_id", "url", text.alias("payload"),
        F.sha1(F.encode(text, "UTF-8")).alias("payload_digest"), F.octet_length(text).cast("long").alias("payload_bytes"))
    originals = (
        headed.where(F.col("payload_bytes") >= MIN_REVISIT_BYTES)
        .groupBy("payload_digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1 AND original IS NOT NULL")
        .select("payload_digest", "original", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("spread"))
    )
    spread = F.pmod(F.xxhash64("page_id"), F.lit(SPREAD)).cast("int")
    found = headed.withColumn("spread", spread).join(originals, ["payload_digest", "spread"], "left")
    other = ~F.col("original").eqNullSafe(F.col("page_id"))
    return found.select(
        "page_id", "url", "payload", "payload_digest", "payload_bytes",
        F.when(other, F.col("original")).alias("refers_to"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Writes `pages` (page_id, url, payload) as WARC files into the new folder `path`."""
    archive = uuid.uuid4()
    now = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    record_uri = lambda page: F.concat(F.lit(f"<urn:archive:{archive}:page:"), F.coalesce(page.cast("string"), F.lit("null")), F.lit(">"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("payload_bytes").cast("string"), F.lit(_GAP))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    url = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    record = F.concat(
        F.lit(f"{VERSION}WARC-Warcinfo-ID: <urn:uuid:{archive}>\r\n"),
        line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", record_uri(F.col("page_id"))),
        line("WARC-Date", F.lit(now)),
        line("WARC-Target-URI", url),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), to_base32(F.col("payload_digest")))),
        F.when(revisit, F.concat(
            line("WARC-Refers-To", record_uri(F.col("refers_to"))),
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(F.lit("")),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"), block,
    )
    about = "software: playlake\r\nformat: WARC File Format 1.1\r\n"
    info = (
        f"{VERSION}WARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:{archive}>\r\nWARC-Date: {now}\r\n"
        f"Content-Type: application/warc-fields\r\nContent-Length: {len(about)}\r\n\r\n{about}")
    first = pages.sparkSession.range(0, 1, 1, 1).select(F.lit(info).alias("value"))
    first.union(resolve_duplicates(pages).select(record.alias("value"))).write.option("lineSep", _GAP).option("compression", "gzip").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of the archives in `path`: page_id, url, record_type, refers_to, payload_digest, payload_bytes, payload.

    A revisit has a null payload; its length and digest are those of the payload that it refers to.
    """
    own = "WARC-Record-ID: <urn:uuid:"
    archive = spark.read.text(path).where(F.col("value").startswith(own)).first()[0].strip()[len(own) : -1]
    start = f"{VERSION}WARC-Warcinfo-ID: <urn:uuid:{archive}>\r\n"
    records = spark.read.option("lineSep", f"{_GAP}{start}").text(path).where(~F.col("value").startswith(f"{VERSION}WARC-Type: warcinfo"))
    parts = F.split("value", _GAP, 3)  # a payload may hold blank lines of its own
    field = lambda name: F.regexp_extract(parts[0], rf"(?:^|\n){name}: ([^\r\n]*)", 1)
    page = lambda uri: F.regexp_extract(uri, r":page:(-?\d+)>$", 1)
    number = lambda text: F.when(text != "", text).cast("long")
    size = F.regexp_extract(parts[1], r"Content-Length: (\d+)", 1).cast("long")
    kind = field("WARC-Type")
    # The last record of a file keeps the gap after it.
    whole = F.when(F.octet_length(parts[2]) > size, F.substring(parts[2], F.lit(1), F.char_length(parts[2]) - len(_GAP))).otherwise(parts[2])
    return records.select(
        number(page(field("WARC-Record-ID"))).alias("page_id"), field("WARC-Target-URI").alias("url"), kind.alias("record_type"),
        number(page(field("WARC-Refers-To"))).alias("refers_to"), from_base32(F.substring(field("WARC-Payload-Digest"), 6, 32)).alias("payload_digest"),
        size.alias("payload_bytes"), F.when(kind == "response", whole).alias("payload"))

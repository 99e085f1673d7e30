"""Web pages written to and read from WARC 1.1 archives.

Pages with equal payloads are stored once: the others become revisit records that refer to it.

Reading splits archives at every line that starts like a record, so that all cores share one
large file. Such a line may also stand inside a payload. Each candidate therefore names the
offset at which its successor must begin, and only candidates that a chain of successors from
the start of the file reaches are records. Runs in which each candidate leads to the next one are
one link of the chain; the links are followed by pointer jumping, which doubles the distance
in every step.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm.storage import stored

# Payloads below this many bytes are never replaced by a reference.
LEAST_SHARED_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_LINE_END = "\r\n"
_BLANK_LINE = "\r\n\r\n"
# Where files are split. The line break is the last byte of the record before.
_MAGIC = "\nWARC/1."
# A response is spread over this many keys when the revisits of it look it up.
_SALTS = 16


def _payload(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def _record_id(page_id: Column, digest: Column) -> Column:
    """A UUID that depends on the page's id and payload alone."""
    name = F.md5(F.concat_ws(":", page_id.cast("string"), digest))
    return F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")


def _field(name: str, value: Column) -> Column:
    """One header line; none if the value is null. Line breaks in it become spaces."""
    line = F.concat(F.lit(f"{name}: "), F.translate(value.cast("string"), "\r\n", "  "), F.lit(_LINE_END))
    return F.coalesce(line, F.lit(""))


def write_archive(
    pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html"
) -> None:
    """Writes one record for each row of ``pages`` to new archive files in the folder ``path``.

    Of equal payloads of at least ``LEAST_SHARED_BYTES`` bytes, that with the smallest id becomes
    a response record and the others revisit it; a null id counts as the largest. Rows that repeat
    id and payload are copies of one record, so all of them are responses. A null payload is empty,
    and a null url is left out.
    """
    rows = pages.select(
        F.col(id_column).cast("long").alias("page_id"),
        F.col(url_column).alias("url"),
        _payload(payload_column).alias("payload"),
        F.octet_length(_payload(payload_column)).alias("size"),
        F.sha2(_payload(payload_column), 256).alias("digest"),
    )
    shared = stored(
        rows.where(F.col("size") >= LEAST_SHARED_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies"),
        "shared-payloads",
    ).withColumn("is_shared", F.lit(True))
    # Short equal payloads have no row in ``shared``, so they find no first record.
    rows = rows.join(shared, "digest", "left")
    revisit = F.coalesce(F.col("is_shared") & ~F.col("first_id").eqNullSafe(F.col("page_id")), F.lit(False))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_LINE_END}Content-Type: text/html; charset=utf-8{_LINE_END}"),
        _field("Content-Length", F.col("size")),
        F.lit(_LINE_END),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    record = F.concat(
        F.lit(f"WARC/1.1{_LINE_END}"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", _record_id(F.col("page_id"), F.col("digest"))),
        _field("WARC-Date", F.lit(datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        _field("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        _field("WARC-Refers-To", F.when(revisit, _record_id(F.col("first_id"), F.col("digest")))),
        _field("Page-ID", F.col("page_id")),
        F.lit(f"Content-Type: application/http;msgtype=response{_LINE_END}"),
        _field("Content-Length", F.octet_length(block)),
        F.lit(_LINE_END),
        block,
        F.lit(_LINE_END),
    )
    # The writer's line end completes the blank line after a record.
    rows.select(record.alias("value")).write.option("lineSep", _LINE_END).text(path)


def _header(text: Column) -> Column:
    return F.substring_index(text, _BLANK_LINE, 1)


def _pieces(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The archives cut at every line that starts like a record, and the texts of these pieces.

    The first table has the columns (file, place, start, next): ``start`` is the offset of the
    candidate record and ``next`` the one at which its successor must begin, null if the piece
    has no valid header. The second has (file, place, text).
    """
    lines = spark.read.option("lineSep", _MAGIC).text(path)
    pieces = stored(
        lines.select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("place"),
            F.octet_length("value").alias("bytes"),
            F.octet_length(_header("value")).alias("header_bytes"),
            header_value(_header("value"), "Content-Length").try_cast("long").alias("content_bytes"),
            F.col("value").startswith(_MAGIC[1:]).alias("has_magic"),
            F.col("value").alias("text"),
        ),
        "archive-pieces",
        compression="zstd",
    )
    before = Window.partitionBy("file").orderBy("block", "place").rowsBetween(Window.unboundedPreceding, -1)
    placed = pieces.drop("text").withColumn("at", F.coalesce(F.sum(F.col("bytes") + len(_MAGIC)).over(before), F.lit(0)))
    # The magic of all but the first piece was taken off as the separator.
    cut = F.when(F.col("at") > 0, len(_MAGIC) - 1).otherwise(0)
    start = F.col("at") - cut
    header_end = start + cut + F.col("header_bytes") + len(_BLANK_LINE)
    complete = (F.col("header_bytes") < F.col("bytes")) & ((F.col("at") > 0) | F.col("has_magic"))
    following = F.when(complete, header_end + F.col("content_bytes") + len(_BLANK_LINE))
    candidates = placed.select("file", "place", start.alias("start"), following.alias("next"))
    return stored(candidates, "archive-candidates"), pieces.select("file", "place", "text")


def _reached(links: DataFrame) -> DataFrame:
    """(file, start) of all links that the chain from the start of each file reaches.

    ``links`` has a row (file, start, next) for each link.
    """
    known = links.select("file", F.col("start").alias("next"))
    jumps = stored(links.join(known, ["file", "next"], "left_semi"), "jumps")
    reached = links.where("start = 0").select("file", "start")
    count = reached.count()
    while True:
        ahead = reached.join(jumps, ["file", "start"]).select("file", F.col("next").alias("start"))
        reached = stored(reached.unionByName(ahead).distinct(), "reached-links")
        before, count = count, reached.count()
        if count == before:
            return reached
        onward = jumps.select("file", F.col("start").alias("next"), F.col("next").alias("later"))
        jumps = stored(jumps.join(onward, ["file", "next"]).select("file", "start", F.col("later").alias("next")), "jumps")


def _exceptions(candidates: DataFrame) -> DataFrame:
    """(file, place, start, owner) of all pieces that aren't one whole record.

    ``owner`` is where the record begins that the piece is a part of. It is null for pieces of
    no record, such as those after a damaged one.
    """
    in_file = Window.partitionBy("file").orderBy("start")
    seen = candidates.withColumn("follower", F.lead("start").over(in_file))
    # Where a successor isn't the next candidate, the one it leads to begins a link of its own.
    far = seen.where("next IS NOT NULL AND NOT next <=> follower").select("file", F.col("next").alias("start")).distinct()
    far = stored(far.withColumn("entered", F.lit(True)), "far-successors")
    begins = ~F.lag("next").over(in_file).eqNullSafe(F.col("start")) | F.col("entered").isNotNull()
    runs = candidates.join(far, ["file", "start"], "left").withColumn("begins", begins)
    runs = runs.withColumn("link", F.last(F.when(F.col("begins"), F.col("start")), True).over(in_file))
    runs = stored(runs.select("file", "place", "start", "next", "link"), "links")
    links = runs.groupBy("file", F.col("link").alias("start")).agg(F.max(F.struct(F.col("start").alias("end"), "next")).alias("last"))
    found = _reached(stored(links.select("file", "start", "last.next"), "chain"))
    marked = runs.join(found.select("file", F.col("start").alias("link"), F.lit(True).alias("real")), ["file", "link"], "left")
    owner = F.last(F.when(F.col("real") & F.col("next").isNotNull(), F.struct("start", "next")), True).over(in_file)
    owned = marked.withColumn("record", owner).withColumn("owner", F.when(F.expr("start < record.next"), F.col("record.start")))
    whole = F.col("owner").eqNullSafe(F.col("start")) & ~F.lead("owner").over(in_file).eqNullSafe(F.col("owner"))
    return stored(owned.withColumn("whole", whole).where("NOT whole").select("file", "place", "start", "owner"), "split-records")


def header_value(header: Column, name: str) -> Column:
    """The value of a named field of a record header, null if it is missing or empty."""
    found = F.regexp_extract(header, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All records of the uncompressed archives in ``path``: (file, header, payload).

    ``header`` is the text of the record's header, for ``header_value``. ``payload`` holds the
    bytes after the HTTP header where the record has one, else the whole block. A record with a
    wrong length is read as it says; what follows can't be told from payload and is left out.
    So is a record that the end of the file cuts off.
    """
    candidates, pieces = _pieces(spark, path)
    # Catalyst broadcasts this table where its files are small, so texts needn't move.
    exceptions = _exceptions(candidates)
    whole = pieces.join(exceptions, ["file", "place"], "left_anti").select("file", "text")
    parts = pieces.join(exceptions.where("owner IS NOT NULL"), ["file", "place"]).groupBy("file", "owner")
    parts = parts.agg(F.array_sort(F.collect_list(F.struct("start", "text"))).alias("parts"))
    joined = parts.select("file", F.array_join("parts.text", _MAGIC).alias("text"))
    records = whole.unionByName(joined).withColumn("header", _header(F.col("text")))
    begin = F.octet_length("header") + len(_BLANK_LINE) + 1
    length = header_value(F.col("header"), "Content-Length").try_cast("int")
    block = F.substring(F.col("text").cast("binary"), begin, length)
    records = records.select("file", "header", length.alias("length"), block.alias("block"))
    http_bytes = F.octet_length(_header(F.col("block").cast("string"))) + len(_BLANK_LINE)
    has_http = F.coalesce(header_value(F.col("header"), "Content-Type").startswith("application/http"), F.lit(False))
    payload = F.when(has_http, F.substring("block", http_bytes + 1, F.col("length"))).otherwise(F.col("block"))
    return records.where(F.octet_length("block") == F.col("length")).select("file", "header", payload.alias("payload"))


def page_payloads(records: DataFrame) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) for each record of ``read_archive``.

    A revisit gets size and digest of the payload that it refers to, and that page's id in ``refers_to``.
    """
    facts = stored(
        records.select(
            header_value(F.col("header"), "Page-ID").cast("long").alias("page_id"),
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
            header_value(F.col("header"), "WARC-Type").alias("record_type"),
            header_value(F.col("header"), "WARC-Record-ID").alias("record_id"),
            header_value(F.col("header"), "WARC-Refers-To").alias("first_record"),
        ),
        "record-facts",
    )
    revisits = facts.where("record_type = 'revisit'").select("page_id", "record_type", "first_record")
    asked = revisits.select(F.col("first_record").alias("record_id")).distinct()
    first = facts.where("record_type = 'response'").join(asked, "record_id", "left_semi").groupBy("record_id")
    first = first.agg(*[F.first(c).alias(c) for c in ("payload_bytes", "payload_digest")], F.first("page_id").alias("refers_to"))
    first = first.withColumnRenamed("record_id", "first_record").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    salt = F.pmod(F.xxhash64("page_id"), F.lit(_SALTS)).cast("int")
    revisits = revisits.withColumn("salt", salt).join(first, ["first_record", "salt"], "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    others = facts.where("record_type <> 'revisit'").withColumn("refers_to", F.lit(None).cast("long"))
    return others.select(columns).unionByName(revisits.select(columns))

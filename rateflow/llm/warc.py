"""WARC archives in which equal payloads are stored once.

``resolve_revisits`` shuffles the headers alone by payload digest and names one record of
each group the response; the others become revisits of it. ``write_archives`` writes the
records with fresh headers through Spark's text writer, whose separator ends each record, so
archives go to any file system that Spark writes. ``read_archives`` reads records back.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rateflow.llm.tables import attach_by_key
from rateflow.session import new_work_dir, table_path

#: Bytes of uncompressed records meant for one archive, which one task reads at a time.
ARCHIVE_BYTES = 32 << 20
LINE = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "id string, uri string, kind string, refers_to string, digest string, payload_bytes bigint, intact boolean"


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 of the payload's SHA-1, from five hex digits to four base32 digits at a time."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(headers: DataFrame, id_column: str) -> DataFrame:
    """Adds ``refers_to`` to headers with ``digest`` and ``payload_bytes``.

    In each group of equal payloads the record with the largest id stays a response and has
    NULL there; the others get its id. Records that share this largest id all stay responses,
    and so do records without an id.
    """
    key = F.concat_ws(":", "digest", "payload_bytes")
    keyed = headers.withColumn("__payload", key)
    groups = keyed.groupBy("__payload").agg(F.count(F.lit(1)).alias("__n"), F.max(id_column).alias("__first"))
    total = headers.count()
    found = attach_by_key(keyed, groups.where("__n > 1"), "__payload", "__n", total, "__first")
    return found.withColumn("refers_to", F.when(F.col(id_column) < F.col("__first"), F.col("__first"))).drop("__payload", "__first")


def _record(uri: Column, record_id: Column, refers_to: Column, digest: Column, size: Column, payload: Column, date: str) -> Column:
    """One record as text, without the two line ends that close it."""
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), size, F.lit(LINE * 2))
    revisit = refers_to.isNotNull()
    body = F.when(revisit, F.lit("")).otherwise(payload)
    link = F.when(revisit, F.concat(F.lit(f"WARC-Profile: {PROFILE}{LINE}WARC-Refers-To: <urn:record:"), refers_to, F.lit(f">{LINE}"))).otherwise("")
    return F.concat(
        F.lit(f"WARC/1.1{LINE}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{LINE}WARC-Record-ID: <urn:record:"), F.coalesce(record_id.cast("string"), F.lit("")),
        F.lit(f">{LINE}WARC-Date: {date}{LINE}WARC-Target-URI: "), F.regexp_replace(F.coalesce(uri, F.lit("")), r"\s+", "%20"), F.lit(LINE), link,
        F.lit("WARC-Payload-Digest: sha1:"), digest, F.lit(f"{LINE}Content-Type: application/http; msgtype=response{LINE}Content-Length: "),
        (F.octet_length(http) + F.octet_length(body)).cast("string"), F.lit(LINE * 2), http, body,
    )


def archive_records(pages: DataFrame, id_column: str = "page_id", uri_column: str = "url", payload_column: str = "html") -> DataFrame:
    """(record): the text of one record per row, dealt to as many partitions as there are to be archives."""
    columns = pages.select(F.col(id_column).alias("id"), F.col(uri_column).alias("uri"), F.coalesce(payload_column, F.lit("")).alias("payload"))
    digests = columns.withColumns({"digest": payload_digest(F.col("payload")), "payload_bytes": F.octet_length("payload")})
    resolved = resolve_revisits(digests.select("id", "digest", "payload_bytes"), "id")
    links = resolved.where("refers_to IS NOT NULL").select("id", "digest", "refers_to").distinct()
    size = digests.agg(F.coalesce(F.sum(F.col("payload_bytes") + 500), F.lit(0))).first()[0]
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    record = _record(F.col("uri"), F.col("id"), F.col("refers_to"), F.col("digest"), F.col("payload_bytes").cast("string"), F.col("payload"), date)
    # Payloads are sent once: the partitions in which they meet their links are the archives. With
    # fewer of them than spark.sql.shuffle.partitions, Spark would deal both sides anew for the join.
    archives = max(size // ARCHIVE_BYTES + 1, int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt, links = (side.repartition(archives, "id", "digest") for side in (digests, links))
    return dealt.join(links, ["id", "digest"], "left").select(record.alias("record"))


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id", uri_column: str = "url", payload_column: str = "html") -> None:
    """Writes one record per row as gzipped archives under ``path``, equal payloads only once.

    NULL payloads count as empty, and empty ones are equal too. White space in an address is
    escaped. Other columns are not read.
    """
    records = archive_records(pages, id_column, uri_column, payload_column)
    records.write.option("lineSep", LINE * 2).option("compression", "gzip").text(path)


def _inflated(data: bytes, step: int = 1 << 20) -> Iterator[bytes]:
    """The content of a plain or gzipped archive, member by member, in small pieces."""
    if data[:2] != b"\x1f\x8b":
        yield from (data[at : at + step] for at in range(0, len(data), step))
        return
    while data:
        member = zlib.decompressobj(wbits=31)
        piece = member.decompress(data, step)
        while piece or member.unconsumed_tail:
            yield piece
            piece = member.decompress(member.unconsumed_tail, step)
        data = member.unused_data


def records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers by lower-case name, content block) of each record, by its stated length.

    Only the record at hand is held, besides the archive as it was stored.
    """
    pieces, held = _inflated(data), bytearray()

    def until(enough) -> bool:
        while not enough():
            piece = next(pieces, None)
            if piece is None:
                return False
            held.extend(piece)
        return True

    while True:
        while held[:2] == b"\r\n":
            del held[:2]
        if not until(lambda: len(held) > 2):
            return
        if held[:2] == b"\r\n":
            continue
        if not until(lambda: b"\r\n\r\n" in held):
            raise ValueError("an archive ends within the headers of a record")
        end = held.index(b"\r\n\r\n")
        lines = held[:end].decode("utf-8", "replace").split(LINE)
        headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
        size = int(headers["content-length"])
        del held[: end + 4]
        if not until(lambda: len(held) >= size):
            raise ValueError("an archive ends within a record")
        yield headers, bytes(held[:size])
        del held[:size]


def _described(headers: dict[str, str], block: bytes) -> tuple:
    """One row of RECORDS: a revisit's payload size comes from the HTTP headers that it keeps."""
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = headers.get("warc-type") == "revisit"
    lengths = [line.partition(b":")[2] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    size = int(lengths[0]) if revisit and lengths else len(payload)
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    bare = [headers.get(name, "").removeprefix("<urn:record:").removesuffix(">") or None for name in ("warc-record-id", "warc-refers-to")]
    intact = revisit or base64.b32encode(hashlib.sha1(payload).digest()).decode() == digest
    return bare[0], headers.get("warc-target-uri"), headers.get("warc-type"), bare[1], digest, size, intact


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``, plain or gzipped.

    ``intact`` tells whether the stored payload has the stated digest (true for revisits,
    which store none). Each archive is read by one task.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in RECORDS.split(", ")]
        kinds = [pa.string()] * 5 + [pa.int64(), pa.bool_()]
        for batch in batches:
            for content in batch.column(0):
                rows = [_described(*record) for record in records(content.as_py())]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages as deduplicated archives and describes the records read back."""
    path = new_work_dir(spark, "archives")
    write_archives(spark.read.parquet(table_path(folder, "pages")), path)
    return read_archives(spark, path).select(
        F.col("id").cast("bigint").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
        F.col("kind").alias("record_type"), F.col("refers_to").cast("bigint").alias("refers_to"), "intact",
    )

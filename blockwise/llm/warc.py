"""Write pages as web archives, normalise monolithic gzip files, and read records back.

An archive written in one go is a single gzip stream: to reach a record, everything
before it must be inflated.  The normaliser inflates such a file once, front to
back, rewrites every record as a gzip member of its own, and writes a sidecar index of
offsets beside the new file, so that readers can go straight to any record.

Pages with equal payloads are stored once: the page with the largest id holds the
payload, the others are revisit records that refer to it.

Defined cases: a null payload is empty; a null url is left out of the header; rows
without an id are archived too and come back without one; of repeated ids with equal
payloads each is a response.  A record must fit in memory, a file need not.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwise.llm.tables import materialise, scratch_path

_END = b"\r\n\r\n"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_CHUNK = 1 << 20
# Compressed bytes read by one task.
_TASK_BYTES = 1 << 22
_RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest of ``payload`` in upper-case base32."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), _SPARK_DIGITS, _BASE32)


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, records_per_file: int = 20_000) -> None:
    """Write ``pages(page_id, url, html)`` under ``path``, each file one gzip stream of records."""
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("html"),
        F.octet_length(payload).alias("bytes"), base32_sha1(payload.cast("binary")).alias("digest"),
    )
    holders = materialise(
        rows.where(F.col("bytes") >= min_revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("holder")), "payload-holders"
    )
    first = F.col("holder").isNull() | F.col("page_id").isNull() | (F.col("page_id") == F.col("holder"))

    def field(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value), F.lit(""))

    def urn(page_id: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))

    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(first, "response").otherwise("revisit"),
        field("WARC-Record-ID", urn(F.col("page_id"))),
        field("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        field("WARC-Refers-To", F.when(~first, urn(F.col("holder")))),
        field("Payload-Length", F.col("bytes").cast("string")),
        field("Content-Length", F.when(first, F.col("bytes")).otherwise(0).cast("string")),
        F.lit("\r\n\r\n"),
        F.when(first, F.col("html")).otherwise(""),
    )
    options = {"compression": "gzip", "lineSep": _END.decode(), "maxRecordsPerFile": records_per_file}
    rows.join(holders, "digest", "left").select(record.alias("value")).write.options(**options).text(path)


def open_location(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of ``uri``, as Spark writes it."""
    if uri.startswith("file:/") and not uri.startswith("file:///"):
        uri = "file://" + uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri)


def read_header(head: bytes) -> dict[str, str]:
    """Header fields of a record by lower-case name."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def records(stream) -> Iterator[bytes]:
    """The records of an inflated ``stream``, each with its closing blank lines."""
    held = b""

    def at_least(size: int) -> bool:
        nonlocal held
        parts, have = [held], len(held)
        while have < size and (more := stream.read(max(_CHUNK, size - have))):
            parts.append(more)
            have += len(more)
        held = b"".join(parts)
        return have >= size

    while at_least(1):
        while (end := held.find(_END)) < 0:
            if not at_least(len(held) + 1):
                raise ValueError("the archive ends within a record header")
        size = end + len(_END) + int(read_header(held[:end])["content-length"]) + len(_END)
        if not at_least(size):
            raise ValueError("the archive ends within a record")
        yield held[:size]
        held = held[size:]


def _normalise(target: str):
    def normalised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, place = open_location(target)
        for batch in batches:
            counts = []
            for source in batch.column(0).to_pylist():
                system, path = open_location(source)
                name = f"{place}/{source.rsplit('/', 1)[1].split('.')[0]}.warc.gz"
                draft = f"{place}/_{uuid.uuid4().hex}"
                index, offset = [], 0
                with system.open_input_stream(path, compression="gzip") as stream, out.open_output_stream(draft, compression=None) as new:
                    for record in records(stream):
                        member = gzip.compress(record, compresslevel=6, mtime=0)
                        new.write(member)
                        index.append(f"{offset} {len(member)}\n")
                        offset += len(member)
                with out.open_output_stream(draft + ".index", compression=None) as new:
                    new.write("".join(index).encode())
                # a repeated task replaces both files by equal ones
                out.move(draft, name)
                out.move(draft + ".index", name + ".index")
                counts.append(len(index))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], names=["source", "records"])

    return normalised


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite every gzip file under ``source`` as ``target/*.warc.gz`` with one member per record.

    Beside each file lies ``*.warc.gz.index``: offset and length of every member.  Returns
    ``source, records`` per file.
    """
    system, place = open_location(target)
    system.create_dir(place, recursive=True)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    paths = files.repartitionByRange(max(1, len(files.inputFiles())), "path")
    return materialise(paths.mapInArrow(_normalise(target), "source string, records long"), "normalised")


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    opened, name = None, None
    for batch in batches:
        rows = []
        for archive, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
            if archive != name:
                system, path = open_location(archive)
                opened, name = system.open_input_file(path), archive
            head, _, rest = gzip.decompress(opened.read_at(length, offset)).partition(_END)
            fields, payload = read_header(head), rest[: -len(_END)]
            digest, kind = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"]
            if kind == "response" and b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                raise ValueError(f"damaged record at {offset} of {archive}")
            own, other = (
                int(fields[f].removeprefix("<urn:page:").rstrip(">")) if f in fields else None for f in ("warc-record-id", "warc-refers-to")
            )
            rows.append((own, int(fields["payload-length"]), digest, kind, other, payload))
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"), r)) for r in rows],
            schema=pa.schema(
                [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                 ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())]
            ),
        )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records under ``path``, found through the sidecar indexes and spread over tasks by offset."""
    entries = spark.read.option("pathGlobFilter", "*.index").text(path)
    at = F.split("value", " ")
    index = entries.select(
        F.regexp_replace(F.col("_metadata.file_path"), r"\.index$", "").alias("archive"),
        at[0].cast("long").alias("offset"), at[1].cast("long").alias("length"),
    )
    # as many tasks as the compressed bytes need, not the short index rows
    tasks = index.agg(F.coalesce(F.ceil(F.sum("length") / _TASK_BYTES), F.lit(1))).first()[0]
    return index.repartitionByRange(int(tasks), "archive", "offset").sortWithinPartitions("archive", "offset").mapInArrow(_read_records, _RECORDS)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive ``pages``, normalise the files, and read every record back."""
    spark = pages.sparkSession
    raw, normal = scratch_path(spark, "archives"), scratch_path(spark, "normal-archives")
    write_archives(pages, raw)
    normalise_archives(spark, raw, normal)
    return read_archives(spark, normal)

"""Write web pages to WARC archives and read them back.

Records are sorted by the digest of their payload and dealt to shards by ranges
of it, so equal payloads lie side by side: the first is written in full, the
others as revisits that refer to it. A shard's records, and so the bytes of its
files, follow from the pages alone, not from how Spark held or retried them.

Tasks write files under temporary names of their own. Spark commits the list of
files of the tasks that succeeded; only those are then given their final names
and listed in the manifest, which is all that readers go by. A task that is lost
or run twice leaves no trace in the archive.

A payload that many pages share would fill one shard. Its revisits are spread
over all shards instead; they name their page by a table of the payloads that
hold a thousandth of all pages or more, of which there are a thousand at most.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import string
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm import tables
from spendscope.sources import store

#: Pages of one payload beyond this share of all pages are spread over the shards.
_LARGE_SHARE = 1000

FILE = "shard int, number int, temporary string, name string, records long, bytes long"
RECORD = (
    "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"
)


def _arrow(schema: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in schema.split(", "))])


def _rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = _arrow(schema)
    return pa.RecordBatch.from_pylist([dict(zip(fields.names, row)) for row in rows], fields)


def filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder that Spark writes to, and its path there."""
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def record_id(kind: str, page_id: int | None, digest: str, repeat: int = 0) -> str:
    """An id that is the same whenever the page is written again."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{kind} {page_id} {digest} {repeat}')}>"


def warc_record(page_id, url, digest: str, size: int, payload: bytes | None, date: str, refers_to=None, repeat: int = 0) -> bytes:
    """One record. Without a payload it is a revisit of the page ``refers_to``:
    its block ends after the page's HTTP headers."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode() + (payload or b"")
    kind = "revisit" if payload is None else "response"
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": record_id(kind, page_id, digest, repeat),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
        "Page-ID": page_id,
    }
    if payload is None:
        headers |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": record_id("response", refers_to, digest),
            "Refers-To-Page-ID": refers_to,
        }
    headers |= {"Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


class _Files:
    """The files of one task: each shard's records in turn, a new file once the
    last one has reached ``file_bytes``."""

    def __init__(self, folder: str, file_bytes: int):
        self._system, self._folder = filesystem(folder)
        self._limit, self._attempt = file_bytes, uuid.uuid4().hex
        self._out, self._file, self.done = None, None, []

    def add(self, shard: int, record: bytes) -> None:
        if self._file and (self._file[0] != shard or self._file[-1] >= self._limit):
            self.close()
        if not self._out:
            number = self.done[-1][1] + 1 if self.done and self.done[-1][0] == shard else 0
            name = f"shard-{shard:06d}-{number:05d}.warc.gz"
            temporary = f"_temporary/{self._attempt}-{name}"
            self._out = self._system.open_output_stream(f"{self._folder}/{temporary}", compression=None)
            self._file = [shard, number, temporary, name, 0, 0]
        # Each record is a gzip member of its own, as readers of archives expect.
        packer = zlib.compressobj(wbits=31)
        packed = packer.compress(record) + packer.flush()
        self._out.write(packed)
        self._file[-2] += 1
        self._file[-1] += len(packed)

    def close(self) -> None:
        if self._out:
            self._out.close()
            self.done.append(tuple(self._file))
            self._out = self._file = None


def _sharded(pages: DataFrame, least_bytes: int, shard_bytes: int, least_shards: int) -> tuple[DataFrame, int]:
    """The records in their shards and order, and the number of shards."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    total = pages.agg(F.count("*"), F.sum(F.octet_length(payload))).first()
    shards = max(least_shards, -(-(total[1] or 0) // shard_bytes))
    keyed = pages.select("page_id", "url", payload.alias("payload")).select(
        "*", F.sha1("payload").alias("digest"), F.octet_length("payload").cast("long").alias("size")
    )
    large = (
        keyed.filter(F.col("size") >= least_bytes)
        .groupBy("digest")
        .agg(F.count("*").alias("copies"), F.min("page_id").alias("first_id"))
        .filter((F.col("copies") > 1) & (F.col("copies") * _LARGE_SHARE >= total[0]))
        .select("digest", "first_id")
    )
    # At most _LARGE_SHARE rows, by the filter above.
    marked = keyed.join(F.broadcast(large), "digest", "left")
    spread = F.col("page_id") != F.col("first_id")
    place = F.when(spread, F.xxhash64("page_id").bitwiseAND((1 << 32) - 1)).otherwise(
        F.conv(F.substring("digest", 1, 8), 16, 10).cast("long")
    )
    placed = marked.select(
        "page_id",
        "url",
        F.unhex("digest").alias("digest"),
        "size",
        F.when(spread, F.col("first_id")).alias("refers_to"),
        F.when(~F.coalesce(spread, F.lit(False)), F.col("payload")).alias("payload"),
        place.alias("place"),
    ).withColumn("shard", F.shiftright(F.col("place") * shards, 32).cast("int"))
    order = ["place", "digest", F.asc_nulls_last("page_id"), "url"]
    return placed.repartitionById(shards, "shard").sortWithinPartitions("shard", *order).drop("place"), shards


def write_archives(
    pages: DataFrame,
    folder: str,
    least_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
    file_bytes: int = 1 << 27,
    shard_bytes: int = 1 << 30,
    least_shards: int = 64,
) -> DataFrame:
    """Write a record per row of ``pages`` to the new folder ``folder`` and
    return the manifest: ``shard``, ``name``, ``records`` and ``bytes`` per file.

    Of the records with equal payloads of ``least_bytes`` or more, that with the
    smallest page id is written in full and the others revisit it; NULL ids come
    last. Shorter payloads are always written in full. A file takes no more
    records once it holds ``file_bytes`` compressed bytes. Pages carry no time
    of their own: ``date`` stands in every record.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    A NULL html is an empty payload, a NULL url leaves its header out. Repeated
    rows are written once each. No pages give an archive without files.
    """
    spark = pages.sparkSession
    records, shards = _sharded(pages, least_bytes, shard_bytes, least_shards)
    system, path = filesystem(folder)
    system.create_dir(f"{path}/_temporary", recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, group, first_id, last, repeat = _Files(folder, file_bytes), None, None, None, 0
        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in ("page_id", "url", "digest", "size", "refers_to", "payload", "shard")]
            for page_id, url, digest, size, refers_to, payload, shard in zip(*columns):
                repeat = repeat + 1 if last == (digest, page_id) else 0
                last = (digest, page_id)
                if payload is not None:
                    if digest == group and size >= least_bytes:
                        refers_to, payload = first_id, None
                    else:
                        group, first_id = digest, page_id
                name = base64.b32encode(digest).decode()
                files.add(shard, warc_record(page_id, url, name, size, payload, date, refers_to, repeat))
        files.close()
        yield _rows(files.done, FILE)

    def give_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = filesystem(folder)
        for batch in batches:
            for row in batch.to_pylist():
                # A task that is run again finds files that have their names already.
                if system.get_file_info(f"{path}/{row['temporary']}").type != fs.FileType.NotFound:
                    system.move(f"{path}/{row['temporary']}", f"{path}/{row['name']}")
            yield batch

    records.mapInArrow(write, FILE).write.parquet(f"{folder}/_written")
    named = spark.read.schema(FILE).parquet(f"{folder}/_written").mapInArrow(give_names, FILE)
    named.select("shard", "name", "records", "bytes").write.parquet(f"{folder}/_manifest")
    # What is left there was written by tasks that were lost.
    system.delete_dir(f"{path}/_temporary")
    return manifest(spark, folder)


def manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The files of a finished archive."""
    return spark.read.schema("shard int, name string, records long, bytes long").parquet(f"{folder}/_manifest")


def read_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an uncompressed archive."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a record: {version[:40]!r}")
        headers = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        size = int(headers["Content-Length"])
        block = stream.read(size)
        if len(block) != size or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {headers.get('WARC-Record-ID')} is cut short")
        yield headers, block


def _page(headers: dict[str, str], block: bytes, with_payload: bool) -> tuple:
    """A row of RECORD. The digest of a payload that is there must be right."""
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if headers["WARC-Type"] == "response":
        size = len(payload)
        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"record {headers['WARC-Record-ID']} does not have its payload")
    else:
        size = int(http.rpartition(b"Content-Length: ")[2])
    page_id, refers_to = (int(headers[name]) if name in headers else None for name in ("Page-ID", "Refers-To-Page-ID"))
    shown = payload if with_payload and headers["WARC-Type"] == "response" else None
    return page_id, headers.get("WARC-Target-URI"), headers["WARC-Type"], digest, size, refers_to, shown


def read_archives(spark: SparkSession, folder: str, with_payload: bool = False) -> DataFrame:
    """A row per record of the files in the archive's manifest.

    ``payload_bytes`` and ``payload_digest`` describe the whole payload, also of
    revisits, which hold none. ``payload`` is NULL for them, and for all records
    unless ``with_payload``. White space and characters beyond ASCII come back
    percent-encoded in ``url``. A damaged record fails the job.
    """
    files = manifest(spark, folder)
    shards = (files.agg(F.max("shard")).first()[0] or 0) + 1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = filesystem(folder)
        for batch in batches:
            for name in batch.column("name").to_pylist():
                with system.open_input_stream(f"{path}/{name}", compression=None) as stream, gzip.open(stream) as archive:
                    rows, held = [], 0
                    for headers, block in read_records(archive):
                        rows.append(_page(headers, block, with_payload))
                        held += len(block) if with_payload else 1
                        if len(rows) == 10_000 or held > 1 << 26:
                            yield _rows(rows, RECORD)
                            rows, held = [], 0
                    yield _rows(rows, RECORD)

    return files.repartitionById(shards, "shard").select("name").mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pages written to archives and read back from them."""
    folder = f"{store.dataset_root(spark, sf_dir)}/page_archives/{store.new_version()}"
    write_archives(tables.pages(spark, sf_dir), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

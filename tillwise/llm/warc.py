"""Web archives with an index for reading single captures.

Pages are sorted by address with the host's labels reversed
(``org,example,www)/path``) and written as WARC files, one compressed member a
record.  The index has two levels.  Blocks of about a thousand captures, in the
same order, are compressed one by one; a small directory has the first and last
key and the place of each block.  A look-up finds the block in the directory,
searches it for the key, and reads only the bytes of that record.

Tasks write files of their own names into the archive's folder, which all
machines must share.  The directory lists only what finished tasks wrote, so
files of a task that was lost and run again are never read.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import accumulate

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.assembly import scratch_path

BLOCK_RECORDS, BLOCK_BYTES = 1024, 8 << 20
#: Payloads below this size are stored again each time.
SMALLEST_REVISIT = 1000
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DIRECTORY = "first_key string, last_key string, index_file string, offset long, length long"
_RECORD = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


@dataclass(frozen=True)
class Archive:
    """A folder of archive and index files, and the folder of the directory table."""

    files: str
    directory: str


def open_folder(folder: str) -> tuple[FileSystem, str]:
    """The store that holds a shared folder, and the folder's path there."""
    return FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", folder))


def url_key(url: str | Column) -> Column:
    """The address with its host lower-cased and reversed; one without ``://`` stays as it is."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    host = F.lower(F.regexp_extract(url, r"://([^/?#]*)", 1))
    rest = F.regexp_extract(url, r"(?s)://[^/?#]*(.*)", 1)
    key = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)
    return F.when(F.instr(url, "://") > 0, key).otherwise(url)


def _name(page: int | None) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record(page: int | None, url: str | None, payload: bytes, digest: str, revisit: bool, original: int | None, date: str) -> bytes:
    """One WARC record; a revisit has the headers of its page but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _name(page),
        "WARC-Date": date,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body)),
    }
    if url is not None:
        # No line break in an address may end its header.
        headers["WARC-Target-URI"] = re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if revisit:
        headers |= {"WARC-Refers-To": _name(original), "WARC-Profile": _REVISIT}
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + body + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The columns of a record; size and digest of a response are those of the payload read."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    revisit = headers["WARC-Type"] == "revisit"
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    return {
        "page_id": _page(headers["WARC-Record-ID"]),
        "url": headers.get("WARC-Target-URI"),
        "payload": None if revisit else payload,
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload),
        "payload_digest": digest if revisit else hashlib.sha1(payload).hexdigest(),
        "record_type": headers["WARC-Type"],
        "refers_to": _page(headers.get("WARC-Refers-To")),
    }


def _deflate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packs ``html``, the last column, before rows are dealt out anew."""
    for batch in batches:
        packed = pa.array((zlib.compress(html.as_buffer(), 1) for html in batch.columns[-1]), pa.binary())
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], packed], names=batch.schema.names)


def _write(folder: str, date: str):
    """Writes the sorted rows of a task and returns its rows of the directory."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if len(b))
        first = next(batches, None)
        if first is None:
            return
        store, path = open_folder(folder)
        name, rows, lines, at, size, indexed = uuid.uuid4().hex, [], [], 0, 0, 0
        with (
            store.open_output_stream(f"{path}/{name}.warc.gz", compression=None) as archive,
            store.open_output_stream(f"{path}/{name}.idx", compression=None) as index,
        ):

            def end_block() -> None:
                nonlocal lines, size, indexed
                data = zlib.compress("\n".join(json.dumps(x) for x in lines).encode())
                index.write(data)
                rows.append((lines[0][0], lines[-1][0], name, indexed, len(data)))
                lines, size, indexed = [], 0, indexed + len(data)

            while first is not None:
                for page, url, html, key, digest, revisit, original in zip(*(c.to_pylist() for c in first.columns)):
                    data = record(page, url, zlib.decompress(html), digest, revisit, original, date)
                    packer = zlib.compressobj(5, zlib.DEFLATED, 31)
                    packed = packer.compress(data) + packer.flush()
                    archive.write(packed)
                    lines.append([key, at, len(packed)])
                    at, size = at + len(packed), size + len(packed)
                    if len(lines) >= BLOCK_RECORDS or size >= BLOCK_BYTES:
                        end_block()
                first = next(batches, None)
            if lines:
                end_block()
        names = [f.split()[0] for f in _DIRECTORY.split(", ")]
        yield pa.record_batch([pa.array(c) for c in zip(*rows)], names=names)

    return run


def write_archive(pages: DataFrame, date: datetime | None = None, folder: str | None = None) -> Archive:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``).

    Of pages with the same payload of at least ``SMALLEST_REVISIT`` bytes, the
    one with the greatest ``page_id`` is stored and the others refer to it.  A
    null html is an empty payload, a null url leaves out the address, and
    repeated rows get a record each.  ``folder`` must be shared by all
    machines; by default it is a new one in the checkpoint folder.  An empty
    table gives an archive without records.
    """
    spark = pages.sparkSession
    folder = folder or scratch_path(spark, "archive")
    store, path = open_folder(folder)
    store.create_dir(f"{path}/files", recursive=True)
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("html"), url_key("url").alias("key")
    ).withColumn("digest", F.sha1("html"))
    large = rows.where(F.octet_length("html") >= SMALLEST_REVISIT)
    packed = rows.select("page_id", "url", "key", "digest", "html").mapInArrow(_deflate, "page_id long, url string, key string, digest string, html binary")
    originals = large.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1")
    rows = packed.join(originals.drop("n"), "digest", "left")
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    rows = rows.select("page_id", "url", "html", "key", "digest", revisit.alias("revisit"), "original")
    rows = rows.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    when = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows.mapInArrow(_write(f"{folder}/files", when), _DIRECTORY).write.parquet(f"{folder}/directory")
    return Archive(f"{folder}/files", f"{folder}/directory")


def read_archive(spark: SparkSession, archive: Archive, urls: Iterable[str] | None = None) -> DataFrame:
    """The records of an archive: all, or the captures of ``urls``.

    Columns: ``page_id``, ``url``, ``payload`` (null for a revisit),
    ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.
    """
    blocks, keys = spark.read.schema(_DIRECTORY).parquet(archive.directory), None
    if urls is not None:
        keys = sorted({r[0] for r in spark.range(1).select(F.explode(F.array(*(url_key(F.lit(u)) for u in urls)))).collect()})
        blocks = blocks.where(F.exists(F.array(*map(F.lit, keys)), lambda k: k.between(F.col("first_key"), F.col("last_key"))))

    def ranges(lines: list) -> Iterator[tuple[int, list[int]]]:
        """Offset and lengths of the wanted records; neighbours are read together."""
        if keys is None:
            yield lines[0][1], [n for _, _, n in lines]
            return
        for key in keys:
            at = bisect_left(lines, key, key=lambda line: line[0])
            while at < len(lines) and lines[at][0] == key:
                yield lines[at][1], [lines[at][2]]
                at += 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.schema([(f.split()[0], {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[f.split()[1]]) for f in _RECORD.split(", ")])
        for row in (r for b in batches for r in b.to_pylist()):
            store, path = open_folder(archive.files)
            with store.open_input_file(f"{path}/{row['index_file']}.idx") as f:
                f.seek(row["offset"])
                lines = [json.loads(x) for x in zlib.decompress(f.read(row["length"])).decode().split("\n")]
            with store.open_input_file(f"{path}/{row['index_file']}.warc.gz") as f:
                for offset, lengths in ranges(lines):
                    f.seek(offset)
                    data, ends = memoryview(f.read(sum(lengths))), [0, *accumulate(lengths)]
                    for start in range(0, len(lengths), 128):
                        cuts = ends[start : start + 129]
                        found = [parse_record(zlib.decompress(data[a:b], 31)) for a, b in zip(cuts, cuts[1:])]
                        yield pa.RecordBatch.from_pylist(found, schema=kind)

    # A row of the directory is small but stands for megabytes, so rows are dealt out by number.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return blocks.repartition(tasks).mapInArrow(run, _RECORD)

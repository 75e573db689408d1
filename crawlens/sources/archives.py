"""Raw archive files: lines, and records in the WARC format.

An archive is a series of gzip members, one per record.  A record is ``WARC/1.0``,
header lines, a blank line, ``Content-Length`` bytes of payload and two CRLFs.  Gzip
files cannot be split, so each file is one unit of work: ``read_archive_records`` runs
``mapInArrow`` over a DataFrame of file paths (spread over tasks), streams each file
once, and emits record batches of bounded size.  Records are found by their gzip member,
so a damaged one changes no other, and a payload may hold ``WARC/1.0`` itself.
"""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_SCHEMA = pa.schema([
    ("file", pa.string()),
    ("record_no", pa.int64()),
    ("warc_type", pa.string()),
    ("target_uri", pa.string()),
    ("record_date", pa.string()),
    ("content_type", pa.string()),
    ("content_length", pa.int64()),
    ("payload", pa.binary()),
    ("error", pa.string()),
])

RECORD_DDL = (
    "file string, record_no bigint, warc_type string, target_uri string, record_date string, "
    "content_type string, content_length bigint, payload binary, error string"
)

ARCHIVE_RECORDS = "path string, record_no bigint, warc_type string, target_uri string, status string, payload binary"

RECORD_INDEX = "path string, record_no bigint, offset bigint, length bigint, warc_type string, target_uri string, status string"

INDEX_SCHEMA = pa.schema([("path", pa.string()), ("record_no", pa.int64()), ("offset", pa.int64()), ("length", pa.int64()), ("warc_type", pa.string()), ("target_uri", pa.string()), ("status", pa.string())])


def read_archive_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of archive files (gzip is decoded by the text source), with their file."""
    return spark.read.text(paths).select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))


def archive_line_counts(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file").agg(F.count(F.lit(1)).alias("lines"))


def line_counts_of_contents(files: DataFrame) -> DataFrame:
    """Text lines of archives held in a table (``path``, ``data``), as (file, lines).

    A last line without a line end counts; what follows damage in a file can't be read."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, data in zip(batch.column("path"), batch.column("data")):
                lines, last = 0, b"\n"
                for member, _, _ in gzip_members(io.BytesIO(data.as_py() or b"")):
                    lines += member.count(b"\n")
                    last = member[-1:] or last
                yield pa.RecordBatch.from_pydict({"file": [path.as_py()], "lines": [lines + (last != b"\n")]})

    return files.select("path", "data").mapInArrow(run, "file string, lines long")


def _open(path: str):
    from pyarrow import fs

    filesystem, inner = fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)
    return filesystem.open_input_stream(inner, compression=None)


def gzip_members(stream, chunk: int = 1 << 20) -> Iterator[tuple[bytes, str | None, int]]:
    """Each gzip member's bytes, with ``truncated`` if it breaks off, and where it starts in the file.

    Bytes that are no gzip give one empty member marked ``bad_header`` and end the file.
    """
    waiting = stream.read(chunk)
    start, passed = 0, len(waiting)  # of the member, and bytes read so far
    while waiting:
        member, parts = zlib.decompressobj(31), []
        while waiting and not member.eof:
            try:
                parts.append(member.decompress(waiting))
            except zlib.error:
                yield b"", "bad_header", start
                return
            waiting = member.unused_data
            if not waiting:
                waiting = stream.read(chunk)
                passed += len(waiting)
        yield b"".join(parts), None if member.eof else "truncated", start
        start = passed - len(waiting)


def parse_record(member: bytes, damage: str | None = None) -> dict:
    """One record from one gzip member; ``error`` says what is damaged, null if nothing is."""
    head, end, rest = member.partition(b"\r\n\r\n")
    headers: dict[str, str] = {}
    for line in head.split(b"\r\n")[1:] if end else []:
        key, _, value = line.decode("utf-8", "replace").partition(":")
        headers.setdefault(key.strip().lower(), value.strip())
    declared = headers.get("content-length", "")
    length = int(declared) if declared.isascii() and declared.isdigit() else None
    if not damage and (not member.startswith(b"WARC/") or length is None):
        damage = "bad_header"
    if damage == "bad_header":
        return {"error": damage, "payload": b""}
    payload = rest[:length]
    return {
        "warc_type": headers.get("warc-type"),
        "target_uri": headers.get("warc-target-uri"),
        "record_date": headers.get("warc-date"),
        "content_type": headers.get("content-type"),
        "content_length": length,
        "payload": payload,
        "error": damage or ("truncated" if len(payload) < length else None),
    }


def _records(stream, name: str) -> Iterator[dict]:
    """Records of one archive, in file order.  A damaged record changes no other."""
    for number, (member, damage, start) in enumerate(gzip_members(stream)):
        yield {"file": name, "record_no": number, "start": start} | parse_record(member, damage)


def _batches(wanted: frozenset[str] | None, max_rows: int, max_bytes: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        size = 0
        for batch in batches:
            for path, name in zip(batch.column("path").to_pylist(), batch.column("name").to_pylist()):
                for rec in _records(_open(path), name):
                    if wanted is not None and rec.get("target_uri") not in wanted:
                        continue
                    rows.append(rec)
                    size += len(rec.get("payload") or b"")
                    if len(rows) >= max_rows or size >= max_bytes:
                        yield pa.RecordBatch.from_pylist(rows, schema=RECORD_SCHEMA)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=RECORD_SCHEMA)
    return run


def read_archive_records(
    files: DataFrame,
    wanted_uris: Iterable[str] | None = None,
    max_rows: int = 2000,
    max_bytes: int = 64 << 20,
) -> DataFrame:
    """Records of the archives in ``files`` (columns ``path``, the location to open, and
    ``name``, the archive's name in the output).  Files are spread over all partitions, and
    output batches stay under ``max_rows`` rows and ``max_bytes`` of payload."""
    n = max(files.sparkSession.sparkContext.defaultParallelism, 1)
    spread = files.select("path", "name").repartition(n, "name")
    wanted = frozenset(wanted_uris) if wanted_uris is not None else None
    return spread.mapInArrow(_batches(wanted, max_rows, max_bytes), RECORD_DDL)


def records_of_contents(files: DataFrame, wanted: UrlFilter | None = None) -> DataFrame:
    """Records of archives held in a table (``path``, and ``data`` with the file's bytes).

    One row per gzip member: path, record_no (from 0), warc_type, target_uri, status
    (``ok``, ``truncated`` or ``bad_header``) and payload (null unless ``ok``).  With
    ``wanted``, records of URLs that the filter excludes are left out where they are read.
    """
    schema = pa.schema([("path", pa.string()), ("record_no", pa.int64()), ("warc_type", pa.string()), ("target_uri", pa.string()), ("status", pa.string()), ("payload", pa.binary())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, data in zip(batch.column("path"), batch.column("data")):
                records = _records(io.BytesIO(data.as_py() or b""), path.as_py())
                if wanted is not None:
                    records = (r for r in records if wanted.may_hold(r.get("target_uri")))
                while some := list(islice(records, 500)):
                    rows = [r | {"path": r["file"], "status": r["error"] or "ok", "payload": None if r["error"] else r["payload"]} for r in some]
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return files.select("path", "data").mapInArrow(run, ARCHIVE_RECORDS)


class UrlFilter:
    """A fixed 16 MB table of bits that says which URLs may be wanted, however many there are.

    One bit stands for all URLs with the same checksum modulo 2**27, so some unwanted ones
    pass; a join must still decide.
    """

    BITS = 27

    def __init__(self, urls: DataFrame, column: str = "url"):
        bit = F.crc32(F.col(column).cast("binary")) % F.lit(1 << self.BITS)
        bits = urls.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
        self.buckets = {r["bucket"]: bytes(r["bits"]) for r in bits.collect()}

    def may_hold(self, url: str | None) -> bool:
        if url is None:
            return False
        # Bit n is position (n - 1) % 32768 of bucket 1 + (n - 1) // 32768; bit 0 is in bucket 0.
        bit = zlib.crc32(url.encode("utf-8", "replace")) % (1 << self.BITS)
        bucket, position = (1 + (bit - 1) // 32768, (bit - 1) % 32768) if bit else (0, 0)
        bits = self.buckets.get(bucket)
        return bits is not None and bool(bits[position // 8] >> position % 8 & 1)


def record_index(files: DataFrame) -> DataFrame:
    """Where each record lies in its archive: path, record_no, offset, length (up to the
    next record or the file's end), warc_type, target_uri and status."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, data in zip(batch.column("path"), batch.column("data")):
                raw = data.as_py() or b""
                rows = [{"path": path.as_py(), "status": r["error"] or "ok"} | {k: r.get(k) for k in ("record_no", "start", "warc_type", "target_uri")} for r in _records(io.BytesIO(raw), "")]
                for row, end in zip(rows, [*(r["start"] for r in rows[1:]), len(raw)]):
                    row |= {"offset": row["start"], "length": end - row["start"]}
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=INDEX_SCHEMA)

    return files.select("path", "data").mapInArrow(run, RECORD_INDEX)


def read_indexed(files: DataFrame, entries: DataFrame) -> DataFrame:
    """Payloads of single records, unpacking only these: ``entries`` (path, offset, length
    and any other columns) with ``payload``, null where the record is damaged.

    The bytes are cut from the file before they leave its row, so no archive is shuffled
    as long as the entries' files are few enough to broadcast.
    """

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = []
            for cut in batch.column("cut"):
                record = parse_record(*next(gzip_members(io.BytesIO(cut.as_py() or b"")), (b"", "bad_header"))[:2])
                payloads.append(None if record["error"] else record["payload"])
            yield batch.drop_columns(["cut"]).append_column("payload", pa.array(payloads, pa.binary()))

    cut = F.substring("data", F.col("offset").cast("int") + 1, F.col("length").cast("int"))
    found = files.select("path", "data").join(entries, "path").select(*entries.columns, cut.alias("cut"))
    return found.mapInArrow(unpack, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in entries.schema) + ", payload binary")

"""Web archives: writing WARC files and reading them back along a verified chain.

Each record is a gzip member of its own, as archive tools expect.  The bytes that begin a
member can also occur inside compressed data or inside a stored payload, so a task that
reads part of a file cannot tell by looking where records begin.  Readers therefore
verify boundaries by their chain:

1. A task tries every place in its byte range where a member could begin.  Where a whole
   record can be read, it emits the record and the offset of its successor.
2. Only what follows from the start of the file is real.  Within a range the chain is
   followed directly; from range to range by pointer jumping, which doubles the
   distance covered in every round.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path
from .common import keep, small
from .files import NewFile, new_folder, open_store

GZIP_MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 8 << 20
FILE_BYTES = 256 << 20
_READ = 1 << 16
_VERSION = b"WARC/1.1\r\n"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 of the payload's SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, digest: str) -> bytes:
    """One gzip member; a revisit (``refers_to`` given) stores the length but no payload."""
    kind, block = ("response", payload) if refers_to is None else ("revisit", b"")
    fields = [("WARC-Type", kind), ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"),
              ("WARC-Date", "1970-01-01T00:00:00Z"), ("Content-Type", "text/html; charset=utf-8"),
              ("WARC-Payload-Digest", f"sha1:{digest}"), ("X-Payload-Length", len(payload))]
    if url is not None:
        fields.append(("WARC-Target-URI", "".join(c for c in url if c >= " ")))
    if page_id is not None:
        fields.append(("X-Page-ID", page_id))
    if refers_to is not None:
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                   ("X-Refers-To-Page-ID", refers_to)]
    fields.append(("Content-Length", len(block)))
    head = _VERSION + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def parse_record(data: bytes) -> tuple[dict[str, str], bytes] | None:
    """Header fields and block of an unpacked member, or None if it is no whole record."""
    head, found, rest = data.partition(b"\r\n\r\n")
    if not found or not head.startswith(_VERSION):
        return None
    fields = dict(line.split(": ", 1) for line in head[len(_VERSION):].decode("utf-8", "replace").split("\r\n")
                  if ": " in line)
    length = fields.get("Content-Length", "")
    if not length.isdigit() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        return None
    return fields, rest[:-4]


def write_archives(pages: DataFrame, revisit_from: int = 0) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``).

    Of pages with equal payloads of at least ``revisit_from`` bytes, the one with the
    largest ``page_id`` is stored in full and the others refer to it; so repeated rows of
    that page are all stored in full.  A null html is an empty payload.  Returns the list
    of files (``path``, ``bytes``); no rows give no files.
    """
    spark = pages.sparkSession
    folder = new_folder(scratch_path(spark, "archives"))
    body = F.coalesce("html", F.lit("")).cast("binary")
    digests = keep(pages.select("page_id", F.sha1(body).alias("sha"), F.octet_length(body).alias("size")), "digests")
    stored = keep(digests.where(F.col("size") >= revisit_from).groupBy("sha").agg(
        F.max("page_id").alias("stored_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "stored")
    refers_to = F.when(~F.col("stored_id").eqNullSafe(F.col("page_id")), F.col("stored_id"))
    rows = pages.select("page_id", "url", body.alias("body"), F.sha1(body).alias("sha")) \
        .join(small(stored), "sha", "left").select("page_id", "url", "body", refers_to.alias("refers_to"))

    def write(batches):
        waiting = ((i, u, b, r) for batch in batches
                   for i, u, b, r in zip(*(batch.column(k) for k in range(4))))
        row = next(waiting, None)
        while row:
            with NewFile(folder, ".warc.gz") as out:
                while row and out.size < FILE_BYTES:
                    page_id, url, payload, refers_to = (x.as_py() for x in row)
                    out.write(record(page_id, url, payload, refers_to, payload_digest(payload)))
                    row = next(waiting, None)
            yield pa.RecordBatch.from_arrays([pa.array([out.path]), pa.array([out.size], pa.int64())],
                                             names=["path", "bytes"])

    return keep(rows.mapInArrow(write, "path string, bytes bigint"), "archive-list")


def _member(read, offset: int) -> tuple[bytes, int] | None:
    """Content and end of the gzip member at ``offset``, or None if no whole one is there."""
    unpacker, parts, at = zlib.decompressobj(31), [], offset
    try:
        while not unpacker.eof:
            data = read(at)
            if not len(data):
                return None
            parts.append(unpacker.decompress(data))
            at += len(data)
    except zlib.error:
        return None
    return b"".join(parts), at - len(unpacker.unused_data)


_FIELDS = {"path": "string", "range": "bigint", "offset": "bigint", "next": "bigint", "exit": "bigint",
           "page_id": "bigint", "url": "string", "record_type": "string", "refers_to": "bigint",
           "payload_bytes": "bigint", "payload_digest": "string"}
_ARROW = pa.schema([(k, pa.string() if t == "string" else pa.int64()) for k, t in _FIELDS.items()])
_SCHEMA = ", ".join(f"{k} {t}" for k, t in _FIELDS.items())


def _described(fields: dict[str, str], block: bytes) -> dict:
    """Columns that tell what a record holds; the digest of a stored payload is computed anew."""
    number = lambda name: int(fields[name]) if name in fields else None
    whole = fields.get("WARC-Type") != "revisit"
    return {"page_id": number("X-Page-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields.get("WARC-Type"),
            "refers_to": number("X-Refers-To-Page-ID"),
            "payload_bytes": len(block) if whole else number("X-Payload-Length"),
            "payload_digest": payload_digest(block) if whole else fields["WARC-Payload-Digest"].removeprefix("sha1:")}


def scan_range(file, size: int, begin: int, end: int) -> list[dict]:
    """Every whole record that could begin in ``begin .. end - 1``, with ``next`` and ``exit``."""
    data = memoryview(held := file.read_at(min(size, end + len(GZIP_MAGIC) - 1) - begin, begin))

    def read(at: int):
        if at < begin + len(data):
            return data[at - begin:at - begin + _READ]
        return file.read_at(min(_READ, size - at), at) if at < size else b""

    found, at = [], held.find(GZIP_MAGIC)
    while at >= 0:
        member = _member(read, begin + at)
        parsed = parse_record(member[0]) if member else None
        if parsed:
            found.append({"offset": begin + at, "next": member[1], **_described(*parsed)})
        at = held.find(GZIP_MAGIC, at + 1)
    exits: dict[int, int | None] = {}
    for r in reversed(found):
        r["exit"] = exits[r["offset"]] = r["next"] if r["next"] >= end else exits.get(r["next"])
    return found


def candidate_records(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Everything in the files that could be a record, with the offset ``next`` of its successor.

    ``exit`` is where the chain from this candidate first leaves its byte range; null if
    the chain breaks off before.
    """
    last = F.floor((F.greatest(F.col("bytes"), F.lit(1)) - 1) / range_bytes)
    ranges = files.select("path", "bytes", F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("range"))

    def scan(batches):
        for batch in batches:
            for path, size, number in zip(*(batch.column(i).to_pylist() for i in range(3))):
                store, plain = open_store(path)
                with store.open_input_file(plain) as file:
                    found = scan_range(file, size, number * range_bytes, min(size, (number + 1) * range_bytes))
                yield pa.RecordBatch.from_pylist([{"path": path, "range": number, **r} for r in found], schema=_ARROW)

    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ranges.repartition(tasks, "path", "range").mapInArrow(scan, _SCHEMA)


def _entries(candidates: DataFrame) -> DataFrame:
    """Offsets at which the real chain enters each byte range: ``(path, entry)``."""
    exits = candidates.select("path", F.col("exit").alias("offset")).where("offset is not null").distinct()
    starts = candidates.where("offset = 0").select("path", "offset")
    jumps = keep(candidates.select("path", "offset", "exit").join(exits.union(starts).distinct(), ["path", "offset"]),
                 "jumps")
    places = jumps.select("path", "offset")
    reached, count = keep(starts, "reached"), -1
    while (now := reached.count()) != count:
        count = now
        ahead = reached.join(jumps, ["path", "offset"]).where("exit is not null").select("path", F.col("exit").alias("offset"))
        reached = keep(reached.union(ahead).distinct(), "reached")
        beyond = jumps.select("path", F.col("offset").alias("exit"), F.col("exit").alias("far"))
        jumps = keep(jumps.join(beyond, ["path", "exit"]).select("path", "offset", F.col("far").alias("exit")), "jumps")
    # The last exit of a file is its end, where no record begins.
    return reached.join(places, ["path", "offset"], "left_semi").withColumnRenamed("offset", "entry")


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of the files, each read once and reached from its file's first record.

    Columns: ``path``, ``offset``, ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_bytes`` and ``payload_digest``.  Whatever looks like a record inside another
    one is left out, and so are records behind a damaged one.
    """
    candidates = keep(candidate_records(files, range_bytes), "candidates")
    entries = _entries(candidates).withColumn("range", F.floor(F.col("entry") / range_bytes))

    def follow(table: pa.Table) -> pa.Table:
        successor = dict(zip(table.column("offset").to_pylist(), table.column("next").to_pylist()))
        real, at = set(), table.column("entry")[0].as_py()
        while at in successor:
            real.add(at)
            at = successor[at]
        kept = [i for i, offset in enumerate(table.column("offset").to_pylist()) if offset in real]
        return table.take(pa.array(kept, pa.int64())).select(_ARROW.names)

    # One group holds the record descriptions of one byte range.
    return candidates.join(entries, ["path", "range"]).groupBy("path", "range").applyInArrow(follow, _SCHEMA) \
        .drop("range", "next", "exit")

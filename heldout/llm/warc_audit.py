"""Fixity audit of WARC replicas with Merkle trees.

Every record is hashed. The records of a byte range of a file, in order, make a
leaf of the file's tree, and 64 neighbouring ranges make the next level, up to
the root. Two replicas are compared from the roots down, following only branches
that differ, so an intact file costs one comparison. A record's own digest header
tells which replica is damaged.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.session import cut_lineage

RANGE_BYTES = 1 << 16
FAN_OUT = 64
_STARTS = (b"WARC/1.1\r\n", b"WARC/1.0\r\n")
_NEXT_RECORD = re.compile(rb"\r\n\r\n(?=WARC/1\.[01]\r\n)")
_GZIP = b"\x1f\x8b\x08"
_RECORD = "file STRING, offset BIGINT, length BIGINT, record_id STRING, digest STRING, intact BOOLEAN"


def page_records(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """``pages`` (page_id, url, html) with the new column ``record``, each page as a WARC resource record.

    Line breaks in a url are left out; a null url or page is empty.
    """
    html = F.coalesce("html", F.lit(""))
    url = F.regexp_replace(F.coalesce("url", F.lit("")), "[\r\n]", "")
    return pages.withColumn("record", F.concat(
        F.lit(_STARTS[0].decode() + "WARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), url, F.lit("\r\nContent-Type: text/html\r\nWARC-Block-Digest: sha256:"),
        F.sha2(html.cast("binary"), 256), F.lit("\r\nContent-Length: "), F.octet_length(html).cast("string"), F.lit("\r\n\r\n"), html, F.lit("\r\n\r\n")))


def write_warc(records: DataFrame, folder: str, records_per_file: int = 20_000, compression: str = "none") -> None:
    """Write column ``record`` as WARC files to a new ``folder``, in the order of the rows; ``compression`` is none or gzip."""
    lines = records.select(F.expr("left(record, length(record) - 1)").alias("value"))  # the writer ends each record with its newline
    lines.write.option("lineSep", "\n").option("maxRecordsPerFile", records_per_file).option("compression", compression).text(folder)


def _unpacked(data: bytes) -> bytes:
    """The content of a file, which may be a row of gzip members; what is left of a damaged member is kept as far as it goes."""
    if not data.startswith(_GZIP):
        return data
    parts, at = [], 0
    while at >= 0:
        member, start = zlib.decompressobj(31), at
        try:
            while at < len(data) and not member.eof:
                parts.append(member.decompress(data[at:at + (1 << 16)]))
                at += 1 << 16
            at = min(at, len(data)) - len(member.unused_data)
        except zlib.error:
            at = start + 1
        at = data.find(_GZIP, at)
    return b"".join(parts)


def _matches(declared: str, body: bytes) -> bool:
    """Whether a digest header (algorithm:value, in hexadecimal or base 32) fits; one that can't be checked does."""
    name, _, value = declared.partition(":")
    if name.lower() not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(name.lower(), body).digest()
    return value.lower() == digest.hex() or value.upper().rstrip("=") == base64.b32encode(digest).decode().rstrip("=")


def _records_of(data: bytes) -> Iterator[tuple[int, int, str | None, bool]]:
    """Start, length, id and soundness of each record; bytes that are no record go with the damaged record before them."""
    at = 0
    while at < len(data):
        head_end = data.find(b"\r\n\r\n", at)
        head = data[at:head_end] if data.startswith(_STARTS, at) and head_end >= 0 else b""
        fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(b":") for x in head.split(b"\r\n")[1:])}
        size = fields.get(b"content-length", b"")
        end = head_end + 8 + int(size) if re.fullmatch(rb"[0-9]{1,12}", size) else len(data) + 1
        whole = end <= len(data) and data[end - 4:end] == b"\r\n\r\n" and (end == len(data) or data.startswith(_STARTS, end))
        if not whole:
            following = _NEXT_RECORD.search(data, at + 1)
            end = following.end() if following else len(data)
        body = data[head_end + 4:end - 4] if whole else b""
        declared = fields.get(b"warc-block-digest", b"").decode(errors="replace")
        yield at, end - at, fields.get(b"warc-record-id", b"").decode(errors="replace") or None, whole and _matches(declared, body)
        at = end


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: file, offset, length, record_id, digest of its bytes, and intact, whether it matches its own digest header.

    Reads WARC/1.0 and 1.1, plain or gzipped; offsets and lengths are those of the
    unpacked file. A task holds one file at a time, so files should have at most some hundred
    MB. File names lose the run id that Spark's writer gives them, so that two
    copies written by Spark can be compared.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                data = _unpacked(content.as_py())
                name = re.sub(r"^(part-\d+)-[0-9a-f-]{36}", r"\1", path.rsplit("/", 1)[-1])
                found = list(_records_of(data))
                yield pa.record_batch({
                    "file": pa.array([name] * len(found), pa.string()), "offset": pa.array([r[0] for r in found], pa.int64()),
                    "length": pa.array([r[1] for r in found], pa.int64()), "record_id": pa.array([r[2] for r in found], pa.string()),
                    "digest": pa.array([hashlib.sha256(data[r[0]:r[0] + r[1]]).hexdigest() for r in found], pa.string()),
                    "intact": pa.array([r[3] for r in found], pa.bool_())})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "[!_.]*").load(folder)
    return files.select("path", "content").mapInArrow(parse, _RECORD)


def _node(hashes: str) -> Column:
    """The hash of a node from its children (place, digest), in order."""
    return F.sha2(F.expr(f"array_join(transform(sort_array(collect_list({hashes})), x -> concat(x.place, ':', x.digest)), ' ')"), 256)


def merkle_tree(records: DataFrame) -> list[DataFrame]:
    """The levels of every file's tree as (file, place, digest), from byte ranges up to the roots."""
    level = records.select("file", (F.col("offset") / RANGE_BYTES).cast("long").alias("range"), F.struct(F.col("offset").alias("place"), "digest").alias("child"))
    levels = [cut_lineage(level.groupBy("file", F.col("range").alias("place")).agg(_node("child").alias("digest")), "merkle")]
    while (levels[-1].agg(F.max("place")).first()[0] or 0) > 0:
        up = levels[-1].select("file", (F.col("place") / FAN_OUT).cast("long").alias("range"), F.struct("place", "digest").alias("child"))
        levels.append(cut_lineage(up.groupBy("file", F.col("range").alias("place")).agg(_node("child").alias("digest")), "merkle"))
    return levels


def _differing(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    pairs = a.select(*keys, F.col("digest").alias("_a")).join(b.select(*keys, F.col("digest").alias("_b")), keys, "full")
    return pairs.where("NOT (_a <=> _b)").select(*keys)


def audit_replicas(a: DataFrame, b: DataFrame) -> DataFrame:
    """Where two replicas, as read by ``read_warc``, differ: one row per record that is not the same in both.

    Columns: file, offset, record_id, length_a, length_b (null where a replica
    has no record at that place) and damaged: "a", "b", "both", or "unknown" if
    both are sound but unlike. Replicas without a difference, or without
    files, give an empty result. A file that only one replica has is reported whole.
    """
    a, b = cut_lineage(a, "replica-a"), cut_lineage(b, "replica-b")
    tree_a, tree_b = merkle_tree(a), merkle_tree(b)
    while len(tree_a) != len(tree_b):
        short = min(tree_a, tree_b, key=len)
        up = short[-1].select("file", F.lit(0).cast("long").alias("place"), F.struct("place", "digest").alias("child"))
        short.append(up.groupBy("file", "place").agg(_node("child").alias("digest")))
    branches = None
    for level_a, level_b in zip(tree_a[::-1], tree_b[::-1]):
        if branches is not None:
            inside = [F.col("file"), (F.col("place") / FAN_OUT).cast("long").alias("range")]
            level_a, level_b = (x.select("*", inside[1]).join(branches, ["file", "range"], "left_semi") for x in (level_a, level_b))
        branches = cut_lineage(_differing(level_a, level_b, ["file", "place"]).withColumnRenamed("place", "range"), "branches")
    sides = []
    for name, rows in (("a", a), ("b", b)):
        near = rows.withColumn("range", (F.col("offset") / RANGE_BYTES).cast("long")).join(branches, ["file", "range"], "left_semi")
        sides.append(near.select("file", "offset", *[F.col(c).alias(f"{c}_{name}") for c in ("length", "record_id", "digest", "intact")]))
    both = sides[0].join(sides[1], ["file", "offset"], "full").where("NOT (digest_a <=> digest_b)")
    bad_a, bad_b = (~F.coalesce(f"intact_{s}", F.lit(False)) for s in "ab")
    return both.select("file", "offset", F.coalesce("record_id_a", "record_id_b").alias("record_id"), "length_a", "length_b",
                       F.when(bad_a & bad_b, "both").when(bad_a, "a").when(bad_b, "b").otherwise("unknown").alias("damaged"))

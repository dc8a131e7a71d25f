"""Deterministic, sharded WARC archives of web pages, and a reader that checks them.

Records are sorted by page id and payload digest.  Shard borders come from a
fixed, hash-chosen sample of these keys, so the same pages give the same files
whatever the cluster.  A shard rolls over to a new file when its compressed
size reaches a limit.  Headers, lengths and digests are made anew from the
payload, and a page whose payload another page has becomes a ``revisit``.

Tasks write under temporary names.  The manifest, committed by Spark, names the
files of the attempts that count; these are then renamed, and a second manifest
lists the final names.  Renaming again after a lost task changes nothing.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcover.llm.storage import attempt_name, open_folder, shared_folder, stored

#: Payload bytes a shard holds on average, and sampled keys per shard.  Smaller inputs get up to FEW_SHARDS smaller ones.
SHARD_BYTES = 1 << 30
FEW_SHARDS, LEAST_BYTES = 200, 1 << 24
SHARD_SAMPLES = 32
#: Compressed size at which a file ends.
FILE_BYTES = 1 << 28
CAPTURED = "1970-01-01T00:00:00Z"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None, copy: int) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}" + f":{copy}>" * bool(copy) + ">" * (not copy)


def warc_record(page_id: int | None, copy: int, url: str | None, payload: bytes, original: tuple[int | None] | None, captured: str) -> bytes:
    """One record; ``original`` is the page whose response holds the same payload, in a tuple, or null for a response."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original else http + payload
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if original else 'response'}", f"WARC-Record-ID: {_record_id(page_id, copy)}", f"WARC-Date: {captured}",
        f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}", f"WARC-Payload-Digest: sha1:{_digest(payload)}", f"WARC-Block-Digest: sha1:{_digest(block)}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if original:
        lines += [f"WARC-Refers-To: {_record_id(original[0], 0)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _write_shards(folder: str, file_bytes: int, captured: str):
    """Write the sorted records of a partition; a row for each file under its temporary name."""

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        system, path = open_folder(folder)
        out, row, key, original, copy = None, {}, None, None, 0
        for batch in batches:
            for r in batch.to_pylist():
                if r["key"] != key:
                    key, original, copy = r["key"], None, 0
                if r["copy_of"] is not None:  # stands before the pages with its key
                    original = (r["copy_of"]["page_id"],)
                    continue
                if out and (row["shard"] != r["shard"] or row["bytes"] >= file_bytes):
                    out.close()
                    yield row
                    out = None
                if not out:
                    number = row["number"] + 1 if row.get("shard") == r["shard"] else 0
                    row = {"shard": r["shard"], "number": number, "temporary": attempt_name(f"{r['shard']:06d}-{number:04d}"), "records": 0, "bytes": 0}
                    system.create_dir(path, recursive=True)
                    out = system.open_output_stream(f"{path}/{row['temporary']}")
                # Of repeated rows of the page that holds the response, the first is it.
                first = original and original[0] == r["page_id"] and not copy
                record = warc_record(r["page_id"], copy, r["url"], r["payload"], None if first else original, captured)
                data = zlib.compress(record, 6, wbits=31)
                out.write(data)
                row["records"] += 1
                row["bytes"] += len(data)
                copy += 1
        if out:
            out.close()
            yield row

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in files(batches):
            yield pa.RecordBatch.from_pylist([row], _MANIFEST)

    return run


_MANIFEST = pa.schema([("shard", pa.int32()), ("number", pa.int32()), ("temporary", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())])


def _publish(folder: str):
    """Give files their final names; one that has it already stays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for batch in batches:
            names = []
            for row in batch.to_pylist():
                names.append(f"pages-{row['shard']:06d}-{row['number']:04d}.warc.gz")
                if system.get_file_info(f"{path}/{row['temporary']}").is_file:
                    system.move(f"{path}/{row['temporary']}", f"{path}/{names[-1]}")
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), batch.column("records"), batch.column("bytes")], ["file", "records", "bytes"])

    return run


def _sort_key(page_id: str, digest: str):
    """A string that sorts by page id, nulls first, then by digest."""
    number = F.lpad(F.hex(F.col(page_id).bitwiseXOR(F.lit(-(1 << 63)))), 16, "0")
    return F.concat(F.coalesce(number, F.lit("")), F.col(digest))


def write_warc(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", min_bytes: int = 0, file_bytes: int = FILE_BYTES, captured: str = CAPTURED) -> DataFrame:
    """Archive every page and return the manifest: ``file``, ``records`` and compressed ``bytes``.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with
    the largest id holds the response; the others, and repeated rows of that
    one, revisit it.  A null payload counts as empty and a null URL is written
    as ``about:blank``.  Ids are whole numbers; null ones sort first.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), F.coalesce(F.col(payload_col).cast("string"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload")).withColumn("key", _sort_key("page_id", "digest"))
    light = stored(rows.select("page_id", "digest", "key", F.octet_length("payload").alias("n")), "page-digests")

    payload = light.agg(F.sum("n")).first()[0] or 0
    shards = max(1, min(FEW_SHARDS, payload // LEAST_BYTES), payload // SHARD_BYTES)
    every = max(1, light.count() // (shards * SHARD_SAMPLES))
    sample = sorted(r[0] for r in light.where(F.pmod(F.xxhash64("key"), F.lit(every)) == 0).select("key").distinct().collect())
    borders = [sample[i * len(sample) // shards] for i in range(1, shards)] if sample else []

    @F.pandas_udf("int")
    def shard_of(keys: pd.Series) -> pd.Series:
        return keys.map(lambda key: bisect_right(borders, key))

    groups = stored(light.where(F.col("n") >= min_bytes).groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("copies")).where("copies > 1"), "payload-groups")
    copies = light.join(groups, "digest").select("key", F.struct(F.col("original").alias("page_id")).alias("copy_of")).distinct()
    nothing = [F.lit(None).cast(t).alias(c) for c, t in (("page_id", "long"), ("url", "string"), ("payload", "binary"))]
    both = rows.select("key", F.lit(None).cast("struct<page_id:bigint>").alias("copy_of"), "page_id", "url", "payload").union(copies.select("key", "copy_of", *nothing))
    both = both.withColumn("shard", shard_of("key")).repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "key", F.col("copy_of").isNull(), "url")
    written = both.mapInArrow(_write_shards(folder, file_bytes, captured), "shard int, number int, temporary string, records long, bytes long")
    attempts = stored(written, "warc-attempts")
    return stored(attempts.mapInArrow(_publish(folder), "file string, records long, bytes long"), "warc-manifest")


def _headers(f: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the empty one; the first line is kept under an empty name."""
    found = {"": f.readline().decode().rstrip("\r\n")}
    while line := f.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


def warc_records(f: io.BufferedIOBase) -> Iterator[dict]:
    """Records of an opened archive, one at a time; raises ValueError where a digest or length does not hold."""
    while f.peek(1):
        head = _headers(f)
        if not head[""].startswith("WARC/"):
            raise ValueError(f"no record begins with {head['']!r}")
        block = f.read(int(head["content-length"]))
        if f.read(4) != b"\r\n\r\n" or head["warc-block-digest"] != f"sha1:{_digest(block)}":
            raise ValueError(f"{head['warc-record-id']}: the block does not match its length and digest")
        http = io.BytesIO(block)
        length, payload = int(_headers(http)["content-length"]), http.read()
        digest = head["warc-payload-digest"].removeprefix("sha1:")
        if head["warc-type"] == "response" and (len(payload), _digest(payload)) != (length, digest):
            raise ValueError(f"{head['warc-record-id']}: the payload does not match its length and digest")
        page = lambda name: None if (text := head[name].split(":")[2].rstrip(">")) == "none" else int(text)
        yield {
            "page_id": page("warc-record-id"), "payload_bytes": length, "payload_digest": digest, "record_type": head["warc-type"],
            "refers_to": page("warc-refers-to") if "warc-refers-to" in head else None, "url": head["warc-target-uri"], "payload": payload if head["warc-type"] == "response" else None,
        }


_RECORD = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.binary())])


def _read_files(folder: str, columns: list[str]):
    schema = pa.schema([_RECORD.field(c) for c in columns])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for name in (n for batch in batches for n in batch.column("file").to_pylist()):
            held: list[dict] = []
            with system.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as packed, io.BufferedReader(packed, 1 << 20) as f:
                for record in warc_records(f):
                    held.append({c: record[c] for c in columns})
                    if len(held) == 500:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held = []
            if held:
                yield pa.RecordBatch.from_pylist(held, schema)

    return run


def read_warc(manifest: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archives in a manifest, checked against its digests."""
    columns = [f.name for f in _RECORD][: None if with_payload else -1]
    kinds = {"int64": "long", "string": "string", "binary": "binary"}
    files = manifest.select("file").repartitionByRange(max(1, manifest.count()), "file")  # a task for each file
    return files.mapInArrow(_read_files(folder, columns), ", ".join(f"{c} {kinds[str(_RECORD.field(c).type)]}" for c in columns))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the table ``pages`` and describe every record as read back from the archives."""
    folder = shared_folder(spark, "warc")
    return read_warc(write_warc(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder), folder, with_payload=False)

"""Write pages as WARC archives and read them back.

Records are dealt to shards by ranges of their id that hold about the same
number of payload bytes. Each shard is written in id order as gzip members,
one per record, and a new file begins when the one at hand has reached its
compressed size. Headers, lengths and digests are made anew from the payload.
The same pages give the same files, byte by byte.

Files are written under temporary names. When all are complete they get their
own names, and a manifest lists them. Readers follow the manifest, so files
that a lost or repeated task left behind are never read.

Edge cases: a null payload is empty; a null url gives an empty target; null
ids come first, in the first shard; of equal payloads the one with the largest
id is a response and the others revisit it, unless none has an id, when all
are responses; rows that share that largest id are all responses; an empty
table gives an empty manifest and no archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby
from urllib.parse import quote, unquote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.llm.frames import broadcast_if_small
from leadflow.session import ensure_checkpoint_dir, fresh_dir
from leadflow.sources.tables import read_table

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Parts into which a range of ids is cut at most, to lay out shards.
FINER = 1 << 16
#: Tasks that read archives at most.
READERS = 20_000


def digest(data: bytes) -> str:
    """SHA-1 in base 32, as archives carry it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def urn(page_id: object) -> str:
    return f"<urn:page:{'' if page_id is None else quote(str(page_id), safe='')}>"


def record(page_id: object, url: str | None, payload: bytes, refers_to: object, date: str) -> bytes:
    """One record. A revisit has the payload's headers, but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": urn(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="%/:?#[]@!$&'()*+,;=~"),
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": urn(refers_to), "WARC-Profile": PROFILE}
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def member(data: bytes) -> bytes:
    """A gzip member without a time stamp."""
    packer = zlib.compressobj(wbits=31)
    return packer.compress(data) + packer.flush()


def write_shard(folder: str, shard: int, records: Iterable[bytes], roll_bytes: int) -> Iterator[dict]:
    """Write records to files of about ``roll_bytes``; yield what each holds
    under which temporary name."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    out, entry = None, {}
    for number, data in enumerate(records):
        if out is None:
            final = f"pages-{shard:06d}-{number:09d}.warc.gz"
            entry = {"name": final, "written_as": f"_{final}.{uuid.uuid4().hex}", "records": 0, "bytes": 0}
            out = store.open_output_stream(posixpath.join(path, entry["written_as"]))
        packed = member(data)
        out.write(packed)
        entry["records"] += 1
        entry["bytes"] += len(packed)
        if entry["bytes"] >= roll_bytes:
            out.close()
            out = None
            yield entry
    if out is not None:
        out.close()
        yield entry


def commit(folder: str, name: str, written_as: str) -> None:
    """Give a file its own name. Done again, it changes nothing."""
    store, path = fs.FileSystem.from_uri(folder)
    source = posixpath.join(path, written_as)
    if store.get_file_info(source).type != fs.FileType.NotFound:
        store.move(source, posixpath.join(path, name))


def cut(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Name the finer cell of each row whose ``cell`` is in ``ranges`` (cell,
    low, width). Names sort like the ids in them."""
    finer = F.floor((F.col("id").cast("double") - F.col("low")) / F.col("width"))
    name = F.concat("cell", F.lpad(F.hex(finer), 4, "0"))
    return rows.join(broadcast_if_small(ranges), "cell", "left").withColumn("cell", F.coalesce(name, "cell")).drop("low", "width")


def shards(sized: DataFrame, shard_bytes: int) -> tuple[DataFrame, list[DataFrame]]:
    """Lay out shards: (cell, shard), and the cuts that lead to the cells.

    Ranges of ids are cut into finer ones until each has at most a shard's
    bytes, so it doesn't matter how ids are spread. Rows of one id stay together.
    """
    rows, cuts = sized.withColumn("cell", F.lit("")), []
    while True:
        key = F.col("id").cast("double")
        cells = rows.groupBy("cell").agg(F.min(key).alias("low"), F.max(key).alias("high"), F.sum("size").alias("size")).checkpoint()
        parts = F.least(F.lit(FINER), F.ceil(8 * F.col("size") / shard_bytes))
        wide = cells.where((F.col("size") > shard_bytes) & (F.col("high") > F.col("low")))
        if wide.isEmpty():
            break
        # The highest id falls into the last cell, not behind it.
        cuts.append(wide.select("cell", "low", ((F.col("high") - F.col("low")) / parts * (1 + 1e-9)).alias("width")).checkpoint())
        rows = cut(rows, cuts[-1])
    before = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    shard = F.floor(F.coalesce(F.sum("size").over(before), F.lit(0)) / shard_bytes).cast("int")
    return cells.select("cell", shard.alias("shard")).checkpoint(), cuts


def write_archives(
    pages: DataFrame, folder: str, roll_bytes: int = 32 << 20, shard_bytes: int = 64 << 20, least_revisit: int = 0,
    date: str = "1970-01-01T00:00:00Z", id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
) -> DataFrame:
    """Write ``pages`` below ``folder`` and return the manifest: name, records
    and bytes of each archive. Payloads of fewer than ``least_revisit`` bytes
    are never revisits. Ids are numbers."""
    ensure_checkpoint_dir(pages.sparkSession)
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("size", F.octet_length("payload").cast("long")).withColumn("digest", F.unhex(F.sha1("payload")))
    sized = rows.select("id", "size", "digest").checkpoint()
    again = sized.where(F.col("size") >= least_revisit).groupBy("digest").agg(F.max("id").alias("last"), F.count("*").alias("rows"))
    again = again.where("rows > 1").select("digest", "last").checkpoint()
    layout, cuts = shards(sized, shard_bytes)
    placed = reduce(cut, cuts, rows.withColumn("cell", F.lit(""))).join(broadcast_if_small(layout), "cell").join(broadcast_if_small(again), "digest", "left")
    placed = placed.select("shard", "id", "url", "payload", F.when(F.col("id").eqNullSafe(F.col("last")), None).otherwise(F.col("last")).alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        present = lambda value: None if pd.isna(value) else value
        # Numbers beside nulls would arrive as floats, so ids come as text.
        each = (row for batch in batches for row in batch.itertuples(index=False))
        for shard, own in groupby(each, key=lambda row: row.shard):
            records = (record(present(r.id), r.url, r.payload.encode(), present(r.refers_to), date) for r in own)
            for entry in write_shard(folder, shard, records, roll_bytes):
                yield pd.DataFrame([entry])

    dealt = placed.repartition("shard").sortWithinPartitions("shard", "id", "url", "payload")
    as_text = dealt.select("shard", F.col("id").cast("string").alias("id"), "url", "payload", F.col("refers_to").cast("string").alias("refers_to"))
    written = as_text.mapInPandas(write, "name string, written_as string, records long, bytes long").checkpoint()

    def rename(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, written_as in zip(batch["name"], batch.pop("written_as")):
                commit(folder, name, written_as)
            yield batch

    written.mapInPandas(rename, "name string, records long, bytes long").write.json(posixpath.join(folder, "manifest"))
    return manifest(pages.sparkSession, folder)


def manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("name string, records long, bytes long").json(posixpath.join(folder, "manifest"))


def parse(stream) -> Iterator[dict]:
    """The records of an uncompressed archive, their digests checked."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.strip().lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        http, _, payload = block.partition(b"\r\n\r\n")
        size = next(int(h.split(b":")[1]) for h in http.split(b"\r\n") if h.lower().startswith(b"content-length:"))
        kind, claimed = headers["warc-type"], headers["warc-payload-digest"].removeprefix("sha1:")
        whole = kind == "response"
        if f"sha1:{digest(block)}" != headers["warc-block-digest"] or whole and (len(payload), digest(payload)) != (size, claimed):
            raise ValueError(f"record {headers['warc-record-id']} is damaged")
        of = lambda name: unquote(headers.get(name, "").removeprefix("<urn:page:").removesuffix(">")) or None
        yield {
            "page_id": of("warc-record-id"), "url": unquote(headers["warc-target-uri"]) or None, "record_type": kind,
            "refers_to": of("warc-refers-to"), "payload_bytes": size, "payload_digest": claimed, "payload": payload.decode() if whole else None,
        }


RECORD = "page_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload string"


def read_archives(spark: SparkSession, folder: str, batch_bytes: int = 8 << 20) -> DataFrame:
    """All records of the archives that the manifest lists, read as a stream.
    Ids are text; a revisit's payload is null."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(folder)
        for name in (n for batch in batches for n in batch["name"]):
            rows, size = [], 0
            with store.open_input_stream(posixpath.join(path, name), compression=None) as raw, gzip.open(raw) as stream:
                for row in parse(stream):
                    rows.append(row)
                    size += len(row["payload"] or "") + 500
                    if size >= batch_bytes:
                        yield pd.DataFrame(rows)
                        rows, size = [], 0
            if rows:
                yield pd.DataFrame(rows)

    archives = manifest(spark, folder)
    # By number, because the manifest is too small to be dealt out otherwise.
    readers = max(1, min(archives.count(), READERS))
    return archives.repartition(readers).mapInPandas(read, RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages below the work folder and report each record as read
    back: size and digest of its payload, and which page a revisit refers to."""
    pages = read_table(spark, folder, "pages")
    archive = fresh_dir(spark, "archives")
    write_archives(pages, archive)
    as_id = lambda c: F.col(c).cast(pages.schema["page_id"].dataType).alias(c)
    return read_archives(spark, archive).select(as_id("page_id"), "payload_bytes", "payload_digest", "record_type", as_id("refers_to"))

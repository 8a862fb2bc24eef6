"""WARC archives in seekable Zstandard bundles, and reading them back.

Each bundle is one file of independent Zstandard frames with several records each, and ends with
the seek table of the Zstandard seekable format in a skippable frame, so any reader of the format
can open it and one record costs the decompression of one frame. The index maps a record to its
bundle, frame and offset within the frame. Pages with an equal payload are stored once: later ones
become ``revisit`` records that refer to the first.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poststream.llm import tables
from poststream.session import checkpoint_folder, stored

MIN_SHARED_BYTES = 100
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 64 << 20
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
INDEX = "page_id long, bundle string, frame int, frame_offset long, record_length long"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"


def first_holders(pages: DataFrame) -> DataFrame:
    """``page_id, digest, refers_to`` of the pages whose payload a page with a smaller id holds."""
    sized = pages.where(F.octet_length("html") >= MIN_SHARED_BYTES).select("page_id", F.sha2("html", 256).alias("digest"))
    first = sized.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("refers_to < last")
    return sized.join(first, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()


def one_line(value: str) -> str:
    """A header value without the control characters that would end it."""
    return "".join(c if c >= " " and c != "\x7f" else f"%{ord(c):02X}" for c in value)


def record(page_id: int | None, url: str | None, html: bytes, refers_to: int | None) -> bytes:
    body = HTTP_HEAD + (html if refers_to is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Date: {datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(html).hexdigest()}",
        f"Payload-Length: {len(html)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {one_line(url)}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


class BundleWriter:
    """Writes records to one bundle, frame by frame, and notes where each went."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        store, path = fs.FileSystem.from_uri(self.path)
        self.out = store.open_output_stream(path, compression=None)
        self.frame, self.size, self.written, self.sizes, self.places = [], 0, 0, [], []

    def add(self, page_id: int | None, data: bytes) -> None:
        self.places.append((page_id, self.path, len(self.sizes), self.size, len(data)))
        self.frame.append(data)
        self.size += len(data)
        if self.size >= FRAME_BYTES:
            self.end_frame()

    def end_frame(self) -> None:
        if self.frame:
            packed = zstandard.ZstdCompressor(level=3).compress(b"".join(self.frame))
            self.out.write(packed)
            self.sizes.append((len(packed), self.size))
            self.written += len(packed)
            self.frame, self.size = [], 0

    def close(self) -> list[tuple]:
        self.end_frame()
        table = b"".join(struct.pack("<II", *size) for size in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.out.close()
        return self.places


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record per row of ``pages`` to bundles in ``folder`` and return the index.

    A null html has an empty payload. ``folder`` must be seen by all executors. A task that is
    run again writes new files, and only those of the attempt that counts are in the index.
    """
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    rows = pages.select("page_id", "url", "html")
    known = first_holders(rows)
    payload = F.sha2(F.coalesce("html", F.lit("")), 256)
    # The payloads meet their roles by page, not by digest, so copies of one page spread evenly.
    roles = rows.withColumn("digest", payload).join(known, ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to")

    def write(parts):
        bundle = None
        for part in parts:
            html = part["html"].cast(pa.binary())
            for i in range(part.num_rows):
                bundle = bundle or BundleWriter(folder)
                page_id = part["page_id"][i].as_py()
                bundle.add(page_id, record(page_id, part["url"][i].as_py(), html[i].as_py() or b"", part["refers_to"][i].as_py()))
                if bundle.written >= BUNDLE_BYTES:
                    yield index_rows(bundle.close())
                    bundle = None
        if bundle:
            yield index_rows(bundle.close())

    return stored(roles.mapInArrow(write, INDEX), "warc-index")


def index_rows(places: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()]
    names = [field.split()[0] for field in INDEX.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*places, strict=True), types, strict=True)], names)


def frame_places(file) -> list[tuple[int, int, int]]:
    """Position, compressed and full size of each frame, from the seek table at a bundle's end."""
    end = file.size()
    count, _, magic = struct.unpack("<IBI", file.read_at(9, end - 9))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("the file has no Zstandard seek table")
    sizes = struct.iter_unpack("<II", file.read_at(8 * count, end - 9 - 8 * count))
    places, position = [], 0
    for packed, full in sizes:
        places.append((position, packed, full))
        position += packed
    return places


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]


def page_number(urn: str | None) -> int | None:
    digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def read_archives(index: DataFrame) -> DataFrame:
    """All records of the bundles in ``index``: one frame is fetched and decompressed at a time.

    The digest of a response is computed from the payload read; a revisit has those of its headers.
    """
    bounds = F.sort_array(F.collect_list(F.struct("frame_offset", "record_length"))).alias("records")
    frames = index.groupBy("bundle", "frame").agg(bounds)

    def load(parts):
        path, file, places = None, None, []
        for part in parts:
            out = []
            for row in part.to_pylist():
                if row["bundle"] != path:
                    path = row["bundle"]
                    store, name = fs.FileSystem.from_uri(path)
                    file = store.open_input_file(name)
                    places = frame_places(file)
                position, packed, full = places[row["frame"]]
                data = zstandard.ZstdDecompressor().decompress(file.read_at(packed, position), max_output_size=full)
                for place in row["records"]:
                    headers, payload = parse(data[place["frame_offset"] :][: place["record_length"]])
                    kind = headers["WARC-Type"]
                    stated = int(headers["Payload-Length"]), headers["WARC-Payload-Digest"].removeprefix("sha256:")
                    size, digest = (len(payload), hashlib.sha256(payload).hexdigest()) if kind == "response" else stated
                    out.append((page_number(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), kind, page_number(headers.get("WARC-Refers-To")), size, digest))
            types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()]
            names = [field.split()[0] for field in RECORD.split(", ")]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)

    return frames.mapInArrow(load, RECORD)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page in the folder ``root`` and list the records read back."""
    folder = f"{checkpoint_folder(spark)}/warc-{uuid.uuid4().hex}"
    index = write_archives(tables.read(spark, root, "pages", "page_id", "url", "html"), folder)
    return read_archives(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

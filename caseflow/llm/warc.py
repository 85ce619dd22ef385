"""Web archives: write pages as WARC records, and make whole-file gzip archives seekable.

An archive compressed as one gzip stream can only be read from its beginning.
The normaliser inflates such a stream once, writes every record as a gzip
member of its own, and puts an index of the members beside the new archive, so
that later reads start at any record.
"""

from __future__ import annotations

import json
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha1

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm import bloom
from caseflow.operators.graphs import cut_lineage
from caseflow.session import new_work_dir
from caseflow.sources.tables import read_table

#: Payloads from this size on are stored once and revisited by their copies.
REVISIT_FROM = 1000
#: A new archive begins after this many bytes of records.
ARCHIVE_BYTES = 256 << 20
#: Bytes that are read or inflated at a time.
PIECE = 1 << 18
LEVEL = 5

_GZIP = 16 + zlib.MAX_WBITS
_ARCHIVES = "path string, records long"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder or file that Spark may name with one slash after the scheme."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def record_head(page_id: str | None, url: str | None, refers_to: str | None, revisit: bool, payload_bytes: int, digest: str) -> tuple[bytes, bytes]:
    """The WARC header and the HTTP header of a page. A revisit ends after them."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n".encode()
    address = re.sub(r"\s", "%20", url or "about:blank")
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:x-page:{page_id or ''}>", f"WARC-Target-URI: {address}", f"WARC-Payload-Digest: sha1:{digest}"]
    if revisit:
        lines += [f"WARC-Refers-To: <urn:x-page:{refers_to or ''}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + (0 if revisit else payload_bytes)}"]
    return ("\r\n".join(lines) + "\r\n\r\n").encode("utf-8", "replace"), http


def headers(block: bytes) -> dict[str, str]:
    """Header fields by lower-case name; the first line is left out."""
    pairs = (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs if name}


def choose_revisits(pages: DataFrame) -> DataFrame:
    """Add ``digest``, ``payload_bytes``, ``revisit`` and ``response_id`` to ``pages(page_id, html)``.

    response_id is the page whose record holds the payload, null where the
    page's own record does. Of equal payloads from REVISIT_FROM bytes on, the
    largest page_id holds it; rows that repeat id and payload all do. A null
    payload counts as empty.
    """
    sized = pages.withColumn("html", F.coalesce("html", F.lit(""))).withColumns({"digest": F.sha1("html"), "payload_bytes": F.octet_length("html").cast("long")})
    large = sized.where(F.col("payload_bytes") >= REVISIT_FROM).groupBy(F.col("digest").alias("of"))
    shared = cut_lineage(large.agg(F.max("page_id").alias("largest"), F.count("*").alias("n")).where("n > 1").drop("n"))
    # Only pages whose digest may be a shared one are shuffled; the others keep their place.
    slots = bloom.slots_for(shared.count())
    rows = bloom.test(sized.select(F.struct("*").alias("page"), "digest"), "digest", bloom.bitmaps(bloom.key_slots(shared, "of", slots)), slots, "maybe")
    alone = rows.where("not maybe").select("page.*", F.lit(False).alias("revisit"), F.lit(None).cast(shared.schema["largest"].dataType).alias("response_id"))
    own = F.col("of").isNull() | F.col("page.page_id").eqNullSafe(F.col("largest"))
    again = rows.where("maybe").join(shared.hint("shuffle_hash"), F.col("digest") == F.col("of"), "left")
    return alone.union(again.select("page.*", (~own).alias("revisit"), F.when(~own, F.col("largest")).alias("response_id")))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write rows of ``choose_revisits`` as WARC files of one gzip stream each; returns ``(path, records)``.

    Every task writes files of its own names, so a task that runs twice leaves
    a file that no row names.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = open_folder(folder)
        store.create_dir(root)
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        row = next(rows, None)
        while row is not None:
            name, records, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
            with store.open_output_stream(f"{root}/{name}", compression=None) as out:
                packer = zlib.compressobj(LEVEL, wbits=_GZIP)
                while row is not None and size < ARCHIVE_BYTES:
                    head, http = record_head(row.page_id, row.url, row.response_id, row.revisit, row.payload_bytes, row.digest)
                    record = head + http + (b"" if row.revisit else row.html.encode("utf-8", "surrogatepass")) + b"\r\n\r\n"
                    out.write(packer.compress(record))
                    records, size, row = records + 1, size + len(record), next(rows, None)
                out.write(packer.flush())
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [records]})

    # Ids go as text: pandas keeps integers beside nulls as floats, which round large ones.
    ids = [F.col(k).cast("string").alias(k) for k in ("page_id", "response_id")]
    return pages.select("url", "html", "digest", "payload_bytes", "revisit", *ids).mapInPandas(write, _ARCHIVES)


class Inflated:
    """Reads a gzip file of one or many members as one stream, a piece at a time."""

    def __init__(self, source):
        self.source, self.inflate, self.packed, self.ready = source, zlib.decompressobj(_GZIP), b"", bytearray()

    def more(self) -> bool:
        """Inflate another piece; false at the end of the file."""
        while True:
            if self.inflate.eof:
                self.packed, self.inflate = self.inflate.unused_data, zlib.decompressobj(_GZIP)
            self.packed = self.packed or self.source.read(PIECE)
            piece = self.inflate.decompress(self.packed, PIECE) if self.packed else self.inflate.flush()
            if not piece and not self.packed:
                return False
            self.packed = self.inflate.unconsumed_tail
            if piece:
                self.ready += piece
                return True

    def until(self, mark: bytes) -> bytes:
        """Everything up to and with the mark; what is left if it never comes."""
        searched = 0
        while (at := self.ready.find(mark, searched)) < 0:
            searched = max(len(self.ready) - len(mark), 0)
            if not self.more():
                at = len(self.ready)
                break
        return self.take(at + len(mark))

    def take(self, size: int) -> bytes:
        out = bytes(self.ready[:size])
        del self.ready[:size]
        return out

    def pieces(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes in pieces; a file that ends early gives fewer."""
        while size > 0 and (self.ready or self.more()):
            piece = self.take(min(size, PIECE))
            size -= len(piece)
            yield piece


@dataclass(frozen=True)
class Member:
    offset: int
    length: int
    record: str
    type: str


def split_members(source, out) -> list[Member]:
    """Copy every record of a compressed archive into a gzip member of its own; memory stays at a few pieces."""
    stream, members, offset = Inflated(source), [], 0
    while (head := stream.until(b"\r\n\r\n").lstrip(b"\r\n")):
        fields = headers(head)
        packer, start = zlib.compressobj(LEVEL, wbits=_GZIP), offset
        out.write(packer.compress(head))
        for piece in stream.pieces(int(fields.get("content-length", 0)) + 4):
            out.write(packer.compress(piece))
        out.write(packer.flush())
        offset = out.tell()
        members.append(Member(start, offset - start, fields.get("warc-record-id", ""), fields.get("warc-type", "")))
    return members


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite the archives of ``archives(path)`` with one gzip member per record.

    Returns ``(path, records)`` of the new archives. Beside each lies
    ``<path>.index``, a line of JSON per record: offset, length, record id and
    type. Archives that have members already are fine.
    """

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = open_folder(folder)
        store.create_dir(root)
        for batch in batches:
            for path in batch["path"]:
                name = f"records-{uuid.uuid4().hex}.warc.gz"
                origin, inner = open_folder(path)
                with origin.open_input_stream(inner, compression=None) as source, store.open_output_stream(f"{root}/{name}", compression=None) as out:
                    members = split_members(source, out)
                with store.open_output_stream(f"{root}/{name}.index", compression=None) as out:
                    out.write("".join(json.dumps(m.__dict__) + "\n" for m in members).encode())
                yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [len(members)]})

    return archives.select("path").mapInPandas(rewrite, _ARCHIVES)


def read_member(source, offset: int, length: int) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of the record whose member lies at the offset."""
    source.seek(offset)
    record = zlib.decompress(source.read(length), _GZIP)
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = headers(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    return fields, headers(http), payload


def read_archives(archives: DataFrame) -> DataFrame:
    """Records of indexed archives: ``(page_id, payload_bytes, payload_digest, record_type, refers_to)``.

    Size and digest are those of the full payload: measured where the record
    holds it, taken from the headers of a revisit.
    """
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                store, inner = open_folder(path)
                with store.open_input_stream(f"{inner}.index", compression=None) as listing:
                    members = [json.loads(line) for line in listing.read().splitlines()]
                rows = []
                with store.open_input_file(inner) as source:
                    for member in members:
                        fields, http, payload = read_member(source, member["offset"], member["length"])
                        revisit = fields["warc-type"] == "revisit"
                        size = int(http["content-length"]) if revisit else len(payload)
                        digest = fields["warc-payload-digest"].removeprefix("sha1:") if revisit else sha1(payload).hexdigest()
                        rows.append((_page(fields["warc-record-id"]), size, digest, fields["warc-type"], _page(fields.get("warc-refers-to", ""))))
                names = [c.split()[0] for c in schema.split(", ")]
                columns = dict(zip(names, zip(*rows))) if rows else {name: [] for name in names}
                yield pd.DataFrame({k: pd.array(v, "Int64") if k in ("page_id", "refers_to") else v for k, v in columns.items()})

    return archives.select("path").mapInPandas(read, schema)


def _page(record_id: str) -> int | None:
    number = record_id.strip("<>").rpartition(":")[2]
    return int(number) if number else None


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as whole-file gzip, make the archives seekable, and list what they hold."""
    folder = new_work_dir(spark, "warc")
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    whole = cut_lineage(write_archives(choose_revisits(pages), f"{folder}/whole"))
    return read_archives(cut_lineage(normalise_archives(whole, f"{folder}/records")))

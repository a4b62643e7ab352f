"""Web archives with a two-level capture index.

Pages are stored as compressed WARC records. The captures, keyed by address with
the host reversed, are sorted into compressed blocks of index lines; a sparse
directory holds the first and last key of each block. A lookup searches the
directory, then one block, and reads only the bytes of the records it wants.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.dataset as ds
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.llm.shared_files import file_system, new_name
from slotwise.session import shared_dir

LINES_PER_BLOCK = 1000
COMPRESSION = 4
#: Records read at once; a batch ends earlier once its payloads reach this many bytes.
ROWS_PER_BATCH, BYTES_PER_BATCH = 500, 32_000_000
#: Compressed bytes of records that one task reads back.
BYTES_PER_TASK = 8_000_000
HEADER = re.compile(rb"^([!-9;-~]+): ?(.*?)\r$", re.M)


def capture_key(url: Column, record: Column | None = None) -> Column:
    """Sort key of an address (host reversed, fragment dropped), with the record's id to name one capture."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#]*)", 1))
    rest = F.regexp_extract(url, r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^#]*)", 1)
    key = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)
    # The key ends with a space, so none may stand in it: an address would else also find those that go on after one.
    key = F.concat(F.replace(F.regexp_replace(key, r"[\r\n\t]", "+"), F.lit(" "), F.lit("%20")), F.lit(" "))
    return key if record is None else F.concat(key, F.coalesce(record.cast("string"), F.lit("-")), F.lit(" "))


def compress(data: bytes) -> bytes:
    packer = zlib.compressobj(COMPRESSION, wbits=31)
    return packer.compress(data) + packer.flush()


def record_bytes(row: dict, captured_at: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the record holding it."""
    payload = row["payload"]
    revisit = row["refers"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    url = re.sub(r"[\r\n]+", " ", row["url"] or "")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: {captured_at}",
        f"WARC-Record-ID: <urn:capture:{'-' if row['record'] is None else row['record']}>",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(row['sha1'])).decode()}",
    ]
    if revisit:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <urn:capture:{row['refers']}>")
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of an uncompressed record; raises ``ValueError`` if its payload is damaged."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = {k.decode(): v.decode("utf-8", "replace") for k, v in HEADER.findall(head + b"\r")}
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    number = lambda name: None if (x := fields.get(name, "<urn:capture:->")[13:-1]) == "-" else int(x)
    if fields["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged payload of {fields['WARC-Record-ID']}")
    return {
        "record": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"), "payload_digest": digest, "payload_bytes": size,
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


def write_archive(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
) -> None:
    """Write every page as a WARC record under ``folder``, and the capture index.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one
    with the smallest id holds the payload and the others refer to it; pages
    without an id always hold theirs. A null page has an empty payload, a null
    address an empty one. Repeated rows give repeated records. Other columns are
    not written; an empty table gives an empty index.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = file_system(folder)
        files.create_dir(path, recursive=True)
        name, offset = new_name("pages", TaskContext.get().partitionId(), ".warc.gz"), 0
        with files.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                lines = {"key": [], "name": [], "offset": [], "length": []}
                for row in batch.to_pylist():
                    record = compress(record_bytes(row, captured_at))
                    out.write(record)
                    for field, value in zip(lines, (row["key"], name, offset, len(record)), strict=True):
                        lines[field].append(value)
                    offset += len(record)
                yield pa.RecordBatch.from_pydict(lines)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = file_system(folder)
        name, offset, lines = new_name("captures", TaskContext.get().partitionId(), ".gz"), 0, []
        with files.open_output_stream(f"{path}/{name}", compression=None) as out:
            for last, batch in _with_last(batches):
                lines += ["\t".join(map(str, row.values())) for row in batch.to_pylist()]
                while len(lines) >= LINES_PER_BLOCK or last and lines:
                    block, lines = lines[:LINES_PER_BLOCK], lines[LINES_PER_BLOCK:]
                    data = compress("\n".join(block).encode())
                    out.write(data)
                    ends = {"first": [block[0].split("\t")[0]], "last": [block[-1].split("\t")[0]]}
                    yield pa.RecordBatch.from_pydict(ends | {"name": [name], "offset": [offset], "length": [len(data)]})
                    offset += len(data)

    payload = F.coalesce(F.col(html_col).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("record"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload")).withColumn("key", capture_key(F.col("url"), F.col("record")))
    shared = rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("sha1")
    shared = shared.agg(F.min("record").alias("holder"), F.count("record").alias("records")).where("records > 1")
    refers = F.when(F.col("record") != F.col("holder"), F.col("holder")).alias("refers")
    linked = rows.join(shared, "sha1", "left").select("record", "url", "payload", "sha1", "key", refers)
    place = "name string, offset long, length long"
    linked.mapInArrow(write, f"key string, {place}").write.parquet(f"{folder}/captures")
    captures = pages.sparkSession.read.parquet(f"{folder}/captures").repartitionByRange("key", "name", "offset")
    lines = captures.sortWithinPartitions("key", "name", "offset")
    lines.mapInArrow(index, f"first string, last string, {place}").write.parquet(f"{folder}/directory")


def _with_last(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, pa.RecordBatch]]:
    """Each batch, with a flag that marks the last one."""
    held = next(batches, None)
    while held is not None:
        following = next(batches, None)
        yield following is None, held
        held = following


class CaptureIndex:
    """The blocks of a capture index that may hold keys between two bounds."""

    def __init__(self, folder: str, low: str, high: str):
        self.files, self.path = file_system(folder)
        directory = ds.dataset(f"{self.path}/directory", filesystem=self.files, format="parquet")
        near = (ds.field("last") >= low) & (ds.field("first") <= high + "\U0010ffff") if directory.schema.names else None
        self.blocks = sorted(directory.to_table(filter=near).to_pylist(), key=lambda b: (b["first"], b["last"]))
        self.lasts = [b["last"] for b in self.blocks]
        self.held: tuple[int, list[list[str]]] = (-1, [])

    def _lines(self, number: int) -> list[list[str]]:
        if self.held[0] != number:
            block = self.blocks[number]
            with self.files.open_input_file(f"{self.path}/{block['name']}") as file:
                file.seek(block["offset"])
                text = zlib.decompress(file.read(block["length"]), wbits=31).decode()
            self.held = number, [line.split("\t") for line in text.split("\n")]
        return self.held[1]

    def find(self, key: str) -> Iterator[tuple[str, int, int]]:
        """File, offset and length of every capture whose key starts with ``key``."""
        number = bisect_left(self.lasts, key)
        while number < len(self.blocks):
            lines = self._lines(number)
            at = bisect_left(lines, [key])
            while at < len(lines) and lines[at][0].startswith(key):
                yield lines[at][1], int(lines[at][2]), int(lines[at][3])
                at += 1
            if at < len(lines):
                return
            number += 1


def read_captures(wanted: DataFrame, folder: str, url_col: str = "url", id_col: str | None = None) -> DataFrame:
    """Read the records of the wanted addresses from an archive.

    With ``id_col``, each row of ``wanted`` names one capture by address and id;
    without it, all captures of the address. Each capture is read once, however
    often it is wanted. Returns ``record`` (its id), ``url``, ``record_type``,
    ``refers_to``, ``payload_digest``, ``payload_bytes`` and ``payload`` (null
    for a revisit).
    """

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_pylist()
            if keys:
                index = CaptureIndex(folder, min(keys), max(keys))
                found = [place for key in sorted(keys) for place in index.find(key)]
                columns = zip(*found, strict=True) if found else ([], [], [])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()), strict=True)],
                    names=["name", "offset", "length"],
                )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = file_system(folder)
        name, file, rows, size = None, None, [], 0
        for batch in batches:
            for place in batch.to_pylist():
                if place["name"] != name:
                    name, file = place["name"], files.open_input_file(f"{path}/{place['name']}")
                file.seek(place["offset"])
                rows.append(parse_record(zlib.decompress(file.read(place["length"]), wbits=31)))
                size += len(rows[-1]["payload"] or b"")
                if len(rows) >= ROWS_PER_BATCH or size >= BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, schema=fields)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=fields)

    fields = pa.schema(
        [("record", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
         ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())]
    )
    key = capture_key(F.col(url_col), F.col(id_col) if id_col else None)
    keys = wanted.select(key.alias("key")).distinct().repartitionByRange("key").sortWithinPartitions("key")
    shared_dir(wanted.sparkSession)
    places = keys.mapInArrow(look_up, "name string, offset long, length long").distinct().checkpoint()
    # A place is a few bytes, whatever the size of its record, so tasks are dealt by the records' lengths.
    size = places.agg(F.sum("length")).first()[0] or 0
    columns = "record long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
    return places.repartitionByRange(size // BYTES_PER_TASK + 1, "name", "offset").sortWithinPartitions("name", "offset").mapInArrow(read, columns)

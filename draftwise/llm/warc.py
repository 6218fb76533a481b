"""Web archives: written with an index, and read back by merged byte ranges.

Every record is a gzip member of its own. The index holds where each record
lies; reading selected records sorts them by place and fetches neighbours in
one go.
"""

from __future__ import annotations

import gzip
import hashlib
from base64 import b32encode
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.llm import files
from draftwise.sources.tables import read_table

INDEX = "page_id bigint, url string, digest string, path string, offset bigint, length bigint"
RECORDS = (
    "page_id bigint, url string, record_type string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, payload binary"
)
TASK_BYTES = 8 << 20  # archive bytes that one reading task takes
SPAN_BYTES = 4 << 20  # the longest merged read, unless one record is longer
GAP_BYTES = 64 << 10  # neighbours this near are read together


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record(page_id, url, payload: bytes, digest: str, refers_to, revisit: bool, date: str) -> bytes:
    """One record: the payload behind an HTTP head, or for a revisit the head alone."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = head.encode() + (b"" if revisit else payload)
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", _name(page_id)),
        ("WARC-Date", date),
        ("WARC-Target-URI", "".join((url or "").splitlines())),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if revisit:
        fields += [
            ("WARC-Refers-To", _name(refers_to)),
            ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        ]
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """The columns of ``RECORDS`` from one record; a response must match its digest."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and digest != b32encode(hashlib.sha1(payload).digest()).decode():
        raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
    return {
        "page_id": _page(fields["WARC-Record-ID"]),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": _page(fields.get("WARC-Refers-To")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": None if revisit else payload,
    }


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for every row of ``pages``; returns the index, one row per record.

    Of rows with the same ``html``, that of the largest ``page_id`` holds the
    payload and the others revisit it. Null html is an empty payload. Repeats
    of the row that holds a payload hold it too, and so do rows without any
    ``page_id`` to refer to.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("sha1", F.sha1(F.encode("html", "utf-8")))
    holders = rows.groupBy("sha1").agg(F.max("page_id").alias("holder"))

    def write(batches):
        out = None
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if out is None:
                    path, out = files.create(folder, ".warc.gz")
                digest = b32encode(bytes.fromhex(row["sha1"])).decode()
                revisit = row["page_id"] != row["holder"]
                payload = row["html"].encode()
                data = record(row["page_id"], row["url"], payload, digest, row["holder"], revisit, date)
                data = gzip.compress(data, 5, mtime=0)
                found.append((row["page_id"], row["url"], digest, path, out.tell(), len(data)))
                out.write(data)
            names = [field.split()[0] for field in INDEX.split(", ")]
            kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names)
        if out is not None:
            out.close()

    return files.written(rows.join(holders, "sha1").mapInArrow(write, INDEX), f"{folder}/index")


def _spans(rows):
    """Group sorted index rows of one file whose records lie close together."""
    group, end = [], 0
    for row in rows:
        near = group and row["path"] == group[0]["path"] and row["offset"] - end <= GAP_BYTES
        if not near or row["offset"] + row["length"] - group[0]["offset"] > SPAN_BYTES:
            if group:
                yield group, end
            group = []
        group.append(row)
        end = row["offset"] + row["length"]
    if group:
        yield group, end


def read_records(selected: DataFrame, payload: bool = True) -> DataFrame:
    """The records of any rows of an index; without ``payload`` that column is null."""
    total = selected.agg(F.sum("length")).first()[0] or 0
    places = selected.select("path", "offset", "length")
    ordered = places.repartitionByRange(total // TASK_BYTES + 1, "path", "offset").sortWithinPartitions("path", "offset")

    def read(batches):
        schema = pa.schema(
            [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
             ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
        )
        for batch in batches:
            for group, end in _spans(batch.to_pylist()):
                start = group[0]["offset"]
                with files.open_file(group[0]["path"]) as source:
                    source.seek(start)
                    data = source.read(end - start)
                cut = (data[r["offset"] - start : r["offset"] - start + r["length"]] for r in group)
                found = [parse(gzip.decompress(c)) for c in cut]
                if not payload:
                    found = [r | {"payload": None} for r in found]
                yield pa.RecordBatch.from_pylist(found, schema)

    return ordered.mapInArrow(read, RECORDS)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then report each record as read from the archives."""
    index = write_archives(read_table(spark, data_dir, "pages"), files.new_folder(spark, "warc"))
    return read_records(index, payload=False).drop("payload")

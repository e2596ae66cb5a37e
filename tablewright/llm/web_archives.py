"""Convert legacy ARC archives to WARC, and read WARC archives back.

An ARC file is a run of records: one header line, then as many bytes as its last field
declares, then a line end. The first record describes the file, and its version says
whether header lines have five fields (1) or ten (2). Each record becomes a WARC record
with the same address, date and bytes, an identifier made from where it came from, and
digests. Where payloads are equal, one record keeps it and the others refer to it.

Records are written by Spark's text writer, whose line separator is the one that ends
a WARC record, so archives can go to any store and a lost task writes its own file anew.
"""

from __future__ import annotations

import base64
import re
import uuid
import zlib
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.session import materialize

_END = b"\r\n\r\n"
#: Fields of a header line by ARC version; the address comes first, the length last.
_FIELDS = {b"1": 5, b"2": 10}
_RECORD = "record_id string, url string, ip string, date string, head binary, payload binary"
_NAMES = ["record_id", "url", "ip", "date", "head", "payload"]
_RECORDS_A_FILE = 5_000


def parse_arc(name: str, content: bytes) -> Iterator[tuple[str, str, str, str, bytes, bytes]]:
    """The records of an ARC file but for its description: identifier, address, IP, date, HTTP head and payload."""
    at, fields = 0, 0
    while at < len(content):
        end = content.index(b"\n", at)
        if end == at:
            at += 1
            continue
        line = content[at:end].rstrip(b"\r")
        if not fields:
            version = content[end + 1 : end + 2]
            if not line.startswith(b"filedesc:") or version not in _FIELDS:
                raise ValueError(f"{name} does not begin like an ARC file of version 1 or 2")
            fields = _FIELDS[version]
            at = end + 1 + int(line.rpartition(b" ")[2])
            continue
        url, ip, date, *_, length = line.rsplit(b" ", fields - 1)
        body = content[end + 1 : end + 1 + int(length)]
        if len(body) < int(length):
            raise ValueError(f"{name} ends within the record at byte {at}")
        head, gap, payload = body.partition(_END) if body.startswith(b"HTTP/") else (b"", b"", body)
        identifier = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{at}')}>"
        when = re.sub(r"(....)(..)(..)(..)(..)(..)", r"\1-\2-\3T\4:\5:\6Z", date.decode())
        yield identifier, url.decode("utf-8", "replace"), ip.decode(), when, head + gap, payload
        at = end + 1 + int(length)


def arc_records(arcs: DataFrame) -> DataFrame:
    """The records of ``arcs`` (``path`` and ``content``, as Spark's ``binaryFile`` source gives them).

    Rows without content have no records.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                if rows := list(parse_arc(path.as_py(), content.as_py() or b"")):
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], _NAMES)

    return arcs.select("path", "content").mapInArrow(each, _RECORD)


def revisits(records: DataFrame, key: str, least_bytes: int) -> DataFrame:
    """Which records repeat the payload of another: ``record_id`` and the other's id, address and date.

    Of records with equal payloads of at least ``least_bytes``, the one with the greatest
    ``key`` keeps it.
    """
    size = F.coalesce(F.octet_length("payload"), F.lit(0))
    one = records.where(size >= least_bytes).select("record_id", F.col(key).alias("key"), "url", "date", F.sha1("payload").alias("digest"))
    one = materialize(one, "digests")
    kept = F.max(F.struct("key", "record_id", "url", "date")).alias("kept")
    groups = one.groupBy("digest").agg(kept, F.count(F.lit(1)).alias("n")).where("n > 1")
    found = one.join(groups, "digest").where("record_id != kept.record_id")
    return materialize(
        found.select("record_id", *[F.col(f"kept.{c}").alias(f"kept_{c}") for c in ("record_id", "url", "date")]), "revisits"
    )


def write_warc(records: DataFrame, path: str, key: str = "record_id", least_bytes: int = 1000) -> None:
    """Write ``records`` to the new folder ``path`` as gzipped WARC files.

    Needs the columns of ``arc_records`` and ``key``; others are not written. Repeated
    payloads are written once, see ``revisits``. A null payload is empty; an empty table
    makes an archive without records.
    """
    joined = records.select(*_NAMES).join(revisits(records, key, least_bytes), "record_id", "left")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 100):
                rows = [_warc_record(**row) for row in batch.slice(at, 100).to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["record"])

    text = joined.mapInArrow(each, "record binary").select(F.col("record").cast("string"))
    options = {"lineSep": _END.decode(), "compression": "gzip", "maxRecordsPerFile": _RECORDS_A_FILE, "zlib.compress.level": "BEST_SPEED"}
    text.write.options(**options).text(path)


def _warc_record(record_id, url, ip, date, head, payload, kept_record_id, kept_url, kept_date) -> bytes:
    """One WARC record without the separator at its end; a revisit has the HTTP head alone."""
    payload, head = payload or b"", head or b""
    block = head if kept_record_id else head + payload
    digest = lambda data: "sha1:" + base64.b32encode(sha1(data).digest()).decode()
    fields = {
        "WARC-Type": "revisit" if kept_record_id else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-IP-Address": ip,
        "WARC-Payload-Digest": digest(payload),
        "WARC-Block-Digest": digest(block),
        "Content-Type": "application/http;msgtype=response" if head else "application/octet-stream",
        "Content-Length": str(len(block)),
    }
    if kept_record_id:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": kept_record_id,
            "WARC-Refers-To-Target-URI": kept_url,
            "WARC-Refers-To-Date": kept_date,
        }
    lines = [f"{k}: {v}" for k, v in fields.items() if v]
    return "\r\n".join(["WARC/1.1", *lines]).encode() + _END + block


def parse_warc(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of a WARC file that comes in pieces."""
    held, at = bytearray(), 0
    for chunk in chunks:
        held += chunk
        while (end := held.find(_END, at)) >= 0:
            lines = held[at:end].decode("utf-8", "replace").split("\r\n")[1:]
            fields = dict(line.split(": ", 1) for line in lines)
            body = end + len(_END)
            if len(held) < body + int(fields["Content-Length"]) + len(_END):
                break
            yield fields, bytes(held[body : body + int(fields["Content-Length"])])
            at = body + int(fields["Content-Length"]) + len(_END)
        del held[:at]
        at = 0
    if held:
        raise ValueError("a WARC file ends within a record")


def _unzipped(data: bytes, at_once: int = 1 << 20) -> Iterator[bytes]:
    stream = zlib.decompressobj(31)
    while data:
        yield stream.decompress(data, at_once)
        data = stream.unconsumed_tail
        if stream.eof:
            data, stream = stream.unused_data, zlib.decompressobj(31)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of gzipped WARC files: ``record_id``, ``record_type``, ``refers_to``, ``url``, ``date``, ``head``,
    ``payload`` (null for revisits) and ``payload_digest`` (SHA-1 as lower-case hexadecimal digits)."""
    names = ["record_id", "record_type", "refers_to", "url", "date", "head", "payload", "payload_digest"]

    def row(fields: dict[str, str], block: bytes) -> tuple:
        head, gap, payload = block.partition(_END) if block.startswith(b"HTTP/") else (b"", b"", block)
        revisit = fields["WARC-Type"] == "revisit"
        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        about = [fields.get(k) for k in ("WARC-Record-ID", "WARC-Type", "WARC-Refers-To", "WARC-Target-URI", "WARC-Date")]
        return *about, head + gap, None if revisit else payload, digest

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.binary() if n in ("head", "payload") else pa.string() for n in names]
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for record in parse_warc(_unzipped(content.as_py())):
                    rows.append(row(*record))
                    if len(rows) == 200:
                        yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)

    schema = ", ".join(f"{n} {'binary' if n in ('head', 'payload') else 'string'}" for n in names)
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content").mapInArrow(each, schema)


def payload_index(records: DataFrame, name: Column) -> DataFrame:
    """What each record of ``read_warc`` holds or refers to, by the ``name`` that is given to records.

    Returns ``name``, ``payload_bytes`` (of the full payload, also for revisits), ``payload_digest``, ``record_type`` and
    ``refers_to``, the name of the record whose payload a revisit repeats. Records may lack a name.
    """
    size = F.octet_length("payload").cast("long").alias("payload_bytes")
    found = materialize(records.select(name.alias("name"), size, "payload_digest", "record_type", "record_id", "refers_to"), "records")
    kept = found.select(F.col("record_id").alias("refers_to"), F.col("name").alias("kept_name"), F.col("payload_bytes").alias("kept_bytes"))
    again = found.where("record_type = 'revisit'").join(kept, "refers_to")
    again = again.select("name", F.col("kept_bytes").alias("payload_bytes"), "payload_digest", "record_type", F.col("kept_name").alias("refers_to"))
    first = found.where("record_type != 'revisit'").withColumn("refers_to", F.lit(None).cast(found.schema["name"].dataType))
    return first.select(again.columns).unionByName(again)

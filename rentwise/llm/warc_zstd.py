"""WARC archives compressed with Zstandard: one frame per record, the dictionary in a leading skippable frame."""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.llm.common import written

DICTIONARY_MAGIC = 0x184D2A5D  # skippable frame that holds the dictionary
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_BYTES = 64 << 10
DICTIONARY_SAMPLES = 256  # payloads of an archive's first records from which its dictionary is trained
ARCHIVE_BYTES = 256 << 20  # an archive is closed at this size (compressed)
READ_BYTES = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_FIELDS = ("record_id long, record_type string, target_uri string, refers_to long, payload_bytes long, "
                 "payload_digest string, payload binary")


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _uri(url: str | None, name: str) -> str:
    """A header-safe target: control characters and spaces percent-encoded; the record's own name for a null URL."""
    return "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url) if url else name


def record(record_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC/1.1 record; a revisit names the record holding the equal payload and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    name = f"urn:uuid:{uuid.uuid4()}" if record_id is None else f"urn:record:{record_id}"
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
               f"WARC-Record-ID: <{name}>", f"WARC-Date: {date}",
               f"WARC-Target-URI: {_uri(url, name)}", f"WARC-Payload-Digest: sha1:{sha1_base32(payload)}",
               "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        headers += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:record:{refers_to}>"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary trained on the samples; None where they are too few or too alike to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        return None


class _Archive:
    def __init__(self, folder: str, samples: list[bytes]):
        files, base = FileSystem.from_uri(folder)
        self.name, self.records, self.size = f"{uuid.uuid4().hex}.warc.zst", 0, 0
        self.out = files.open_output_stream(f"{base}/{self.name}", compression=None)  # the name would make it compress once more
        dictionary = _dictionary(samples)
        if dictionary:
            content = dictionary.as_bytes()
            self.out.write(struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content)
        self.compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)

    def add(self, data: bytes) -> None:
        frame = self.compressor.compress(data)
        self.out.write(frame)
        self.records, self.size = self.records + 1, self.size + len(frame)


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    archive = None

    def closed():
        archive.out.close()
        return pa.RecordBatch.from_pydict({"archive": [archive.name], "records": [archive.records]})

    for batch in batches:
        for start in range(0, batch.num_rows, DICTIONARY_SAMPLES):
            rows = [(i, url, payload or b"", to) for i, url, payload, to
                    in zip(*(column.to_pylist() for column in batch.slice(start, DICTIONARY_SAMPLES).columns))]
            if archive is None:
                archive = _Archive(folder, [payload for _, _, payload, _ in rows if payload])
            for i, url, payload, to in rows:
                archive.add(record(i, url, payload, to, date))
            if archive.size >= ARCHIVE_BYTES:
                yield closed()
                archive = None
    if archive is not None:
        yield closed()


def write_archives(pages: DataFrame, folder: str, record_id: str = "page_id", url: str = "url", payload: str = "html",
                   min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row of ``pages`` to archives in ``folder``; returns ``archive`` (file name), ``records``.

    Of rows with equal payloads of at least ``min_revisit_bytes``, the one with the largest id becomes the response and
    the others revisit it.  A null payload counts as empty; a row without an id is always a response, under a random name.  ``folder`` is a path or URI that all executors reach.  A
    task that is run again writes new files, and the returned table names only those of finished tasks.
    """
    files, base = FileSystem.from_uri(folder)
    files.create_dir(base, recursive=True)
    rows = pages.select(F.col(record_id).alias("id"), F.col(url).alias("url"),
                        F.coalesce(F.col(payload), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    repeated = written(rows.where(F.length("payload") >= min_revisit_bytes).groupBy("digest")
                       .agg(F.max("id").alias("response"), F.count("*").alias("n")).where("n > 1").drop("n"), "warc-repeated")
    refers = F.when((F.length("payload") >= min_revisit_bytes) & (F.col("response") != F.col("id")), F.col("response"))
    records = rows.join(repeated, "digest", "left").select("id", "url", "payload", refers.alias("refers_to"))
    return written(records.mapInArrow(lambda batches: _write(batches, folder, date), "archive string, records long"),
                   "warc-archives")


def frames(stream) -> Iterator[bytes]:
    """The decoded frames of an archive, using the dictionary of a leading skippable frame."""
    data, dictionary, first = stream.read(READ_BYTES), None, True
    while data:
        while len(data) < 8 and (more := stream.read(READ_BYTES)):
            data += more
        magic, size = struct.unpack("<II", data[:8].ljust(8, b"\0"))
        if 0x184D2A50 <= magic <= 0x184D2A5F:
            while len(data) < 8 + size and (more := stream.read(READ_BYTES)):
                data += more
            if len(data) < 8 + size:
                raise ValueError("the archive ends inside a skippable frame")
            if first and magic == DICTIONARY_MAGIC:
                content = bytes(data[8:8 + size])
                if content.startswith(FRAME_MAGIC):  # the dictionary may itself be compressed
                    content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                dictionary = zstandard.ZstdCompressionDict(content)
            data = data[8 + size:]
        else:
            frame, parts = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj(), []
            while not frame.eof:
                if not data:
                    raise ValueError("the archive ends inside a record's frame")
                parts.append(frame.decompress(data))
                data = frame.unused_data if frame.eof else stream.read(READ_BYTES)
            yield b"".join(parts)
        first = False
        data = data or stream.read(READ_BYTES)


def _number(uri: str | None) -> int | None:
    return int(uri.removeprefix("<urn:record:").removesuffix(">")) if uri and uri.startswith("<urn:record:") else None


def parse(data: bytes) -> tuple:
    """The fields of one record of any type; raises ValueError where a header, a length or the digest is wrong.

    The payload is what follows the HTTP headers, or the whole block of a record without any.  Its length and digest are
    worked out where the record doesn't state them, and not checked where the payload was transferred in another encoding.
    """
    head, separator, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if not separator or version not in ("WARC/1.0", "WARC/1.1") or missing:
        raise ValueError(f"not a WARC record: {version[:20]!r}, without {sorted(missing)}")
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{fields['warc-record-id']}: the block does not have the {length} bytes its header states")
    block, revisit, http = rest[:length], fields["warc-type"] == "revisit", {}
    if fields.get("content-type", "").startswith("application/http"):
        top, _, block = block.partition(b"\r\n\r\n")
        http = {name.strip().lower(): value.strip() for name, _, value in (line.partition(b":") for line in top.split(b"\r\n")[1:])}
    size = http.get(b"content-length", b"")
    stated = int(size) if size.isdigit() and b"transfer-encoding" not in http else None if revisit else len(block)
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    known = algorithm.lower() == "sha1" and b"transfer-encoding" not in http
    if not revisit and (len(block) != stated or known and sha1_base32(block) != digest.upper()):
        raise ValueError(f"{fields['warc-record-id']}: the payload does not match its stated length or digest")
    return (_number(fields["warc-record-id"]), fields["warc-type"], fields.get("warc-target-uri"), _number(fields.get("warc-refers-to")),
            stated, digest or (None if revisit else sha1_base32(block)), None if revisit else block)


def read_archives(archives: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """Read the records of the archives named in column ``archive``, one row each with the RECORD_FIELDS.

    Records of any type are returned; those that another tool named have no ``record_id``.

    A revisit has the length and digest of the full payload, and a null ``payload``; with ``with_payload`` false, that
    column is always null.  A damaged archive fails the job rather than losing records.
    """
    def read(batches):
        schema = pa.schema([("record_id", pa.int64()), ("record_type", pa.string()), ("target_uri", pa.string()),
                            ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("payload", pa.binary())])
        files, base = FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("archive").to_pylist():
                rows, size = [], 0
                with files.open_input_stream(f"{base}/{name}", compression=None) as stream:
                    for data in frames(stream):
                        *fields, payload = parse(data)
                        rows.append((*fields, payload if with_payload else None))
                        size += len(data)
                        if size > 16 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    spark = archives.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return archives.select("archive").repartition(tasks).mapInArrow(read, RECORD_FIELDS)

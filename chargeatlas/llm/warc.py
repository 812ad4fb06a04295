"""Write web pages to dictionary-compressed WARC files and read them back.

Each task writes its own files. It trains a Zstandard dictionary on a file's first records, embeds it in a leading
skippable frame and compresses each record as a separate frame, which allows random access by offset.
File names are unique per task attempt, and a file is part of the archive only once it is listed in the index
that Spark commits. A failed or duplicate task attempt therefore leaves only unindexed orphan files.
"""

from __future__ import annotations

import base64
import hashlib
import io
import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chargeatlas.llm.columns import replicate_rows, deduplicate_by_key, sha256_bytes
from chargeatlas.llm.staging import checkpoint_and_release_shuffle
from chargeatlas.llm.warc_format import (
    begin_archive,
    decode_archive,
    decode_headers,
    encode_record,
)
from chargeatlas.operators.joins import lookup_join, get_shuffle_partitions

REVISIT_BYTES = 1000
FILE_BYTES = 1 << 30
TRAINING_BYTES = 1 << 21
_BATCH_BYTES = 1 << 22
_UNKNOWN_URL = "urn:x-unknown:url"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("page_id", "payload_bytes"), pa.int64()),
        **dict.fromkeys(
            ("url", "record_type", "record_id", "refers_to_id", "payload_sha1"),
            pa.string(),
        ),
        "payload": pa.binary(),
    }
)


class WarcArchive:
    """A folder of ``.warc.zst`` files and their index, on a file system that both Spark and Arrow can access."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        fs = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
        self.spark = spark
        self.uri = fs.makeQualified(path).toUri().toASCIIString()
        self._index_path = f"{folder.rstrip('/')}/index"

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        folder: str,
        revisit_bytes: int = REVISIT_BYTES,
        file_bytes: int = FILE_BYTES,
        level: int = 3,
        captured_at: datetime | None = None,
    ) -> WarcArchive:
        """Write one record per (``page_id``, ``url``, ``html``) row to a folder with no existing archive.

        The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least ``revisit_bytes``
        are deduplicated: the page with the largest id (nulls lowest), then the largest URL, gets the only response
        record and the rest get revisit records. Duplicate rows each get a record. Characters not allowed in a URI
        are percent-encoded. Files roll over once they exceed ``file_bytes``. Empty input produces no WARC files.
        """
        archive = cls(pages.sparkSession, folder)
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        writer = _Writer(archive.uri, uuid.uuid4(), date, file_bytes, level)
        index = _build_captures(pages, revisit_bytes).mapInArrow(
            writer.write, from_arrow_schema(_INDEX_SCHEMA)
        )
        index.write.parquet(archive._index_path)
        return archive

    def index(self) -> DataFrame:
        """Return the ``page_id``, ``file``, ``offset`` and compressed ``length`` of each record."""
        return self.spark.read.parquet(self._index_path)

    def records(self) -> DataFrame:
        """Read all records. A revisit has a null ``payload`` but carries the original payload's size and digest.

        The job fails on a corrupt frame, a payload digest mismatch or a missing record.
        """
        uri = self.uri

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
                yield from _read_file(f"{uri}/{entry['file']}", entry["count"])

        files = (
            self.index()
            .groupBy("file")
            .count()
            .repartition(get_shuffle_partitions(self.spark))
        )
        return files.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))

    def record_at(self, file: str, offset: int) -> dict[str, Any]:
        """Read the record at an indexed offset without scanning the preceding records."""
        fs, path = FileSystem.from_uri(f"{self.uri}/{file}")
        with fs.open_input_file(path) as stream:
            return _parse_record(*next(decode_archive(stream, offset)))

    def inventory(self) -> DataFrame:
        """Return the records without payloads, adding ``refers_to``: the page id of a revisit's original response."""
        records = checkpoint_and_release_shuffle(self.records().drop("payload"))
        counts = records.groupBy("refers_to_id").count()
        targets = records.selectExpr(
            "record_id AS refers_to_id", "page_id AS refers_to"
        ).join(counts, "refers_to_id")
        return lookup_join(
            records, targets, "refers_to_id", "left", uses="count"
        ).select(*records.columns, "refers_to")


def _build_captures(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """Build one row per output record. ``original`` is set for duplicate payloads; revisits have a null payload."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(
        F.struct(
            F.col("page_id").cast("long").alias("id"), F.col("url").alias("url")
        ).alias("page"),
        F.when(F.octet_length(payload) >= revisit_bytes, sha256_bytes(payload)).alias(
            "sha256"
        ),
        F.unhex(F.sha1(payload)).alias("sha1"),
        F.octet_length(payload).alias("size"),
        payload.alias("payload"),
    )
    eligible = checkpoint_and_release_shuffle(
        pages.where(F.col("size") >= revisit_bytes).drop("payload")
    )
    dupes = eligible.groupBy("sha256").agg(
        F.max("page").alias("original"), F.count("*").alias("uses")
    )
    dupes = checkpoint_and_release_shuffle(dupes.where("uses > 1"))
    is_original = F.col("page") == F.col("original")
    responses = lookup_join(pages, dupes, "sha256", "left", uses="uses").where(
        F.isnull("original") | is_original
    )
    counts = (
        lookup_join(eligible, dupes, "sha256", "inner", uses="uses")
        .groupBy(*eligible.columns, "original")
        .count()
    )
    revisits = replicate_rows(
        counts, F.col("count") - is_original.cast("int"), "copy"
    ).drop("count", "copy")
    return deduplicate_by_key(responses, "sha256", F.isnotnull("original")).unionByName(
        revisits.hint("rebalance"), allowMissingColumns=True
    )


@dataclass(frozen=True)
class _Writer:
    uri: str
    archive_id: uuid.UUID
    date: str
    file_bytes: int
    level: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write a task's captures, yielding each file's index entries once the file is closed."""
        captures = (row.as_py() for batch in batches for row in batch.to_struct_array())
        records = (
            (capture["page"]["id"], self._record(capture)) for capture in captures
        )
        while training_records := _take_by_size(records, TRAINING_BYTES):
            dictionary_frame, compressor = begin_archive(
                [record for _, record in training_records], self.level
            )
            name, index = f"{uuid.uuid4().hex}.warc.zst", []
            fs, folder = FileSystem.from_uri(self.uri)
            fs.create_dir(folder)
            with fs.open_output_stream(
                f"{folder}/{name}", compression=None, buffer_size=_BATCH_BYTES
            ) as stream:
                offset = stream.write(dictionary_frame)
                records = chain(training_records, records)
                for page_id, record in records:
                    length = stream.write(compressor.compress(record))
                    index.append(
                        {
                            "page_id": page_id,
                            "file": name,
                            "offset": offset,
                            "length": length,
                        }
                    )
                    if (offset := offset + length) > self.file_bytes:
                        break
            yield pa.RecordBatch.from_pylist(index, _INDEX_SCHEMA)

    def _record(self, capture: dict[str, Any]) -> bytes:
        original = capture["original"]
        is_revisit = capture["payload"] is None
        # Derive the original response's id from its payload hash so revisits in other tasks can reference it.
        original_id = (
            original and f"<{uuid.uuid5(self.archive_id, capture['sha256']).urn}>"
        )
        headers = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": (
                original_id if original and not is_revisit else f"<{uuid.uuid4().urn}>"
            ),
            "WARC-Date": self.date,
            "WARC-Target-URI": _as_uri(capture["page"]["url"]),
            "WARC-Page-ID": capture["page"]["id"],
            "WARC-Payload-Digest": f"sha1:{base64.b32encode(capture['sha1']).decode()}",
            "Content-Type": "application/http; msgtype=response",
        }
        if is_revisit:
            headers["WARC-Profile"] = _REVISIT_PROFILE
            headers["WARC-Refers-To"] = original_id
            headers["WARC-Refers-To-Target-URI"] = _as_uri(original["url"])
            headers["WARC-Refers-To-Date"] = self.date
        http_header = _HTTP_HEADER_TEMPLATE.format(capture["size"]).encode()
        return encode_record(headers, http_header + (capture["payload"] or b""))


def _as_uri(url: str | None) -> str:
    return _UNKNOWN_URL if url is None else quote(url, safe=string.punctuation)


def _take_by_size[T](
    items: Iterator[tuple[T, bytes]], target_bytes: int
) -> list[tuple[T, bytes]]:
    batch = []
    while target_bytes > 0 and (item := next(items, None)):
        batch.append(item)
        target_bytes -= len(item[1])
    return batch


def _read_file(uri: str, expected_count: int) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(uri)
    with fs.open_input_file(path) as stream:
        records = decode_archive(stream)
        while batch := _take_by_size(records, _BATCH_BYTES):
            expected_count -= len(batch)
            yield pa.RecordBatch.from_pylist(
                [_parse_record(*record) for record in batch], _RECORD_SCHEMA
            )
    if expected_count:
        raise ValueError(f"{uri} does not have the records that the index lists")


def _parse_record(headers: dict[str, str], block: bytes) -> dict[str, Any]:
    message = io.BytesIO(block)
    size = int(decode_headers(message)["content-length"])
    payload = None
    digest = base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:"))
    if headers["warc-type"] == "response":
        payload = message.read()
        if (len(payload), hashlib.sha1(payload).digest()) != (size, digest):
            raise ValueError(
                f"the payload of {headers['warc-record-id']} does not match its length and digest"
            )
    return {
        "page_id": int(headers["warc-page-id"]) if "warc-page-id" in headers else None,
        "payload_bytes": size,
        "url": (
            None
            if headers["warc-target-uri"] == _UNKNOWN_URL
            else headers["warc-target-uri"]
        ),
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "refers_to_id": headers.get("warc-refers-to"),
        "payload_sha1": digest.hex(),
        "payload": payload,
    }

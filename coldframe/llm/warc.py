"""Deduplicated web archives: each payload is stored once, and duplicate captures become revisit records.

Only headers are shuffled by payload digest. Revisit payloads are dropped before anything is written.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib
from datetime import datetime, timezone
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldframe.llm import arrays
from coldframe.llm.arrays import MEGABYTE, Batches
from coldframe.llm.corpus import deduplicate_by_key, stored, limit_arrow_batch_size
from coldframe.llm.warc_records import PAGE_ID_HEADER, format_record, parse_records
from coldframe.operators.joins import lookup_join, sparse_join
from coldframe.session import run_concurrently
from coldframe.sources.files import Location

MIN_REVISIT_BYTES = 100
FILE_MEGABYTES = 32

_HEADER_BYTES = 600
_COMPRESSION_LEVEL = 3
_MAX_CONCURRENT_RENAMES = 32
_RECORD_FIELDS = {
    "page_id": "long",
    "url": "string",
    "record_type": "string",
    "record_id": "string",
    "stated_digest": "string",
    "payload_digest": "string",
    "payload_bytes": "long",
    "payload": "binary",
}


def deduplicate(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Convert ``(page_id, url, html)`` rows to records for `write_archives`, deduplicating their payloads.

    The payload is the html, as raw bytes or UTF-8; null html becomes an empty payload. Among identical payloads of at
    least ``min_bytes``, the page with the smallest id is the ``response``. The others become ``revisit`` records, which
    reference it through ``refers_to`` and ``refers_to_url`` and have a null payload. Smaller payloads are always
    stored as responses.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    captures = pages.select(
        F.col("page_id").cast("long"), "url", payload.alias("payload")
    )
    captures = deduplicate_by_key(captures, "page_id", "payload")
    metadata_columns = {
        "payload_digest": F.sha2("payload", 256),
        "payload_bytes": F.length("payload").cast("long"),
    }
    headers = stored(
        captures.withColumns(metadata_columns)
        .filter(F.col("payload_bytes") >= min_bytes)
        .drop("payload")
    )
    digest_groups = headers.groupBy("payload_digest").agg(
        F.min(F.struct("page_id", "url")).alias("first"), F.count("*").alias("n")
    )
    originals = digest_groups.filter("n > 1").selectExpr(
        "payload_digest", "first.page_id AS refers_to", "first.url AS refers_to_url"
    )
    revisits = stored(
        lookup_join(headers, originals, "payload_digest", spread=["page_id"]).filter(
            "page_id != refers_to"
        )
    )

    responses = sparse_join(
        captures, revisits.select("page_id"), "page_id", "left_anti"
    ).withColumns(metadata_columns)
    return responses.withColumn("record_type", F.lit("response")).unionByName(
        revisits.withColumn("record_type", F.lit("revisit")), allowMissingColumns=True
    )


def write_archives(
    records: DataFrame,
    path: str,
    date: datetime | None = None,
    file_megabytes: int = FILE_MEGABYTES,
) -> None:
    """Write records from `deduplicate` to a new directory as ``*.warc.gz`` files, one gzip member per record.

    ``date`` is the capture time and defaults to now. ``file_megabytes`` is the approximate maximum uncompressed file
    size. URLs are percent-encoded as needed for headers; a null or empty URL becomes ``urn:page:<id>``.

    Output goes through Spark's text writer, which supports any file system and commits each task exactly once. The
    trailing zero byte of a gzip member doubles as the line separator, so the writer adds no extra bytes.
    """
    limit_arrow_batch_size(records.sparkSession)
    timestamp = (
        (date or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    chunks = records.mapInArrow(
        partial(_compress_records, date=timestamp), "chunk binary"
    ).select(F.col("chunk").cast("string"))
    chunks.write.option("maxRecordsPerFile", file_megabytes).text(
        path, compression="none", lineSep="\0"
    )
    _rename_part_files(Location(records.sparkSession, path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the response and revisit records from the ``*.warc`` and ``*.warc.gz`` files in a directory.

    ``stated_digest`` comes from the header. ``payload_digest`` (hex SHA-256) and ``payload_bytes`` are computed from
    ``payload``, and all three are null for revisits. ``page_id`` is null for third-party archives. Each task holds one
    compressed file in memory at a time. A corrupt file raises an error that includes its path.
    """
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    files = reader.load(Location(spark, path).pattern)
    return files.select("path", "content").mapInArrow(
        _parse_archives, ", ".join(map(" ".join, _RECORD_FIELDS.items()))
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit from `read_archives` with its original's payload columns and page id (as ``refers_to``).

    The original is the first response with the same stated digest. If there is none, the columns stay null. Drop
    ``payload`` beforehand to shuffle only the headers.
    """
    payload_columns = [
        name
        for name in ("payload_digest", "payload_bytes", "payload")
        if name in records.columns
    ]
    responses, revisits = (
        records.filter(F.col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    matched_responses = lookup_join(
        responses,
        revisits.select("stated_digest").distinct(),
        "stated_digest",
        spread=["record_id"],
    )
    first_response = F.min_by(
        F.struct(F.col("page_id").alias("refers_to"), *payload_columns),
        F.struct("page_id", "record_id"),
    )
    originals = (
        matched_responses.groupBy("stated_digest")
        .agg(first_response.alias("first"))
        .select("stated_digest", "first.*")
    )
    resolved = lookup_join(
        revisits.drop(*payload_columns),
        originals,
        "stated_digest",
        "left",
        spread=["record_id"],
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _rename_part_files(output_dir: Location) -> None:
    """Rename part files to ``*.warc.gz`` concurrently, since each rename is a slow copy on an object store."""

    def rename_files(paths: list[str]) -> None:
        for path in paths:
            Location(output_dir.spark, path).rename(
                f"{path.removesuffix('.txt')}.warc.gz"
            )

    if part_files := output_dir.glob("part-*.txt"):
        n_threads = min(len(part_files), _MAX_CONCURRENT_RENAMES)
        run_concurrently(
            output_dir.spark,
            *(
                partial(rename_files, part_files[i::n_threads])
                for i in range(n_threads)
            ),
        )


def _compress_records(batches: Batches, date: str) -> Batches:
    """Gzip about a megabyte of records into each output row, omitting the trailing zero byte."""
    compress = partial(gzip.compress, compresslevel=_COMPRESSION_LEVEL, mtime=0)
    for batch in batches:
        stored_bytes = batch["payload_bytes"].to_numpy() * batch[
            "payload"
        ].is_valid().to_numpy(zero_copy_only=False)
        for row_slice in arrays.slices_by_size(stored_bytes + _HEADER_BYTES, MEGABYTE):
            chunk = b"".join(
                compress(format_record(record, date))
                for record in batch[row_slice].to_pylist()
            )
            # A gzip member ends with the high byte of its uncompressed size, which is nonzero for records of 16 MB or
            # more. In that case, append an empty member to supply the trailing zero.
            yield pa.record_batch(
                {"chunk": [(chunk if chunk[-1] == 0 else chunk + compress(b""))[:-1]]}
            )


def _parse_archives(batches: Batches) -> Batches:
    schema = pa.schema(
        {
            name: pa.int64() if dtype == "long" else dtype
            for name, dtype in _RECORD_FIELDS.items()
        }
    )
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            try:
                for headers, payload in parse_records(content.as_py()):
                    if headers.get("warc-type") in ("response", "revisit"):
                        rows.append(_row(headers, payload))
                        buffered_bytes += len(payload) + _HEADER_BYTES
                    if buffered_bytes > 4 * MEGABYTE:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                raise ValueError(f"damaged archive {path}: {error}") from error
    yield pa.RecordBatch.from_pylist(rows, schema)


def _row(headers: dict[str, str], payload: bytes) -> dict:
    page_id = headers.get(PAGE_ID_HEADER.lower())
    row = {
        "page_id": page_id and int(page_id),
        "url": headers.get("warc-target-uri"),
        "record_type": headers["warc-type"],
        "record_id": headers.get("warc-record-id"),
        "stated_digest": headers.get("warc-payload-digest"),
    }
    if row["record_type"] == "response":
        row.update(
            payload_digest=hashlib.sha256(payload).hexdigest(),
            payload_bytes=len(payload),
            payload=payload,
        )
    return row

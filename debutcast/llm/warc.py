"""Read and write web pages as dictionary-compressed WARC files on the executors.

Records are compressed individually, which allows random access by offset but prevents the compressor
from exploiting redundancy across pages. A dictionary trained on the records makes up for that.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, struct, unhex, when, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from debutcast.llm import warc_format
from debutcast.llm.batches import BATCH_BYTES, slice_by_size, value_sizes
from debutcast.llm.documents import text_or_empty
from debutcast.llm.task_files import qualify_uri, resolve_filesystem
from debutcast.operators.joins import lookup
from debutcast.session import materialize, get_shuffle_partitions

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Placeholder for pages without a URL, since a response record requires a target URI.
NO_URL = "about:blank"

# Larger pages are excluded from dictionary training because they reveal little about content shared across pages.
MAX_SAMPLE_BYTES = 64 << 10

# Dictionary training fails with fewer samples, so the sample is padded to this size with empty records.
MIN_SAMPLES = 32

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "file_name": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveSettings:
    """Settings for writing a WARC archive.

    Payloads of at least ``revisit_bytes`` are deduplicated, and files roll over at ``file_bytes``.
    The dictionary is capped at ``dictionary_bytes`` and trained on at most ``sample_records`` records.
    """

    revisit_bytes: int = 1000
    file_bytes: int = 256 << 20
    dictionary_bytes: int = 110 << 10
    sample_records: int = 1024
    level: int = 6


def write_archive(
    pages: DataFrame,
    directory: str,
    settings: ArchiveSettings = ArchiveSettings(),
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per page to a new ``directory``, and return the index of files and offsets.

    Among pages with identical payloads of at least ``revisit_bytes``, the one with the largest
    ``page_id`` (then ``url``; null is smallest) becomes the response and the others become revisit
    records. Null html is written as an empty payload and a null URL as ``NO_URL``. Duplicate rows
    produce duplicate records.

    Each task attempt writes its own files, and Spark commits the index that lists them, so orphaned
    files from failed or superseded attempts are never part of the archive.
    """
    spark = pages.sparkSession
    uri = qualify_uri(pages.sparkSession, directory)
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        text_or_empty("html").cast("binary").alias("payload"),
    )
    dictionary = _train_dictionary(captures, settings, date)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = warc_format.make_record_compressor(
            dictionary, settings.level
        ).compress
        rows = chain.from_iterable(
            batch[chunk].to_pylist()
            for batch in batches
            for chunk in slice_by_size(value_sizes(batch["payload"]), BATCH_BYTES)
        )
        for first_row in rows:
            file_system, path = resolve_filesystem(uri)
            file_system.create_dir(path)
            file_name = f"{uuid.uuid4().hex}.warc.zst"
            index_entries = []
            with file_system.open_output_stream(
                f"{path}/{file_name}", compression=None, buffer_size=BATCH_BYTES
            ) as file:
                offset = file.write(
                    warc_format.build_dictionary_frame(dictionary)
                    + compress(_build_warcinfo_record(file_name, date))
                )
                for row in chain([first_row], rows):
                    length = file.write(compress(_build_page_record(date, **row)))
                    index_entries.append((row["page_id"], file_name, offset, length))
                    offset += length
                    if offset >= settings.file_bytes:
                        break
            yield pa.record_batch(list(zip(*index_entries)), schema=_INDEX_SCHEMA)

    index = _with_revisit_targets(captures, settings.revisit_bytes).mapInArrow(
        write_files, from_arrow_schema(_INDEX_SCHEMA)
    )
    index.write.parquet(f"{directory}/index")
    return read_index(spark, directory)


def read_index(spark: SparkSession, directory: str) -> DataFrame:
    """Read the archive index: each record's ``page_id``, ``file_name``, and frame ``offset`` and ``length``."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{directory}/index"
    )


def read_archive(spark: SparkSession, directory: str) -> DataFrame:
    """Read an archive's response and revisit records. Revisit records have a null ``payload``.

    Files are streamed, and a payload that does not match its recorded digest raises an error.
    """
    uri = qualify_uri(spark, directory)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file_name in chain.from_iterable(
            batch["file_name"].to_pylist() for batch in batches
        ):
            file_system, path = resolve_filesystem(uri)
            with file_system.open_input_file(f"{path}/{file_name}") as file:
                for fields, block in warc_format.read_records(file):
                    if fields["warc-type"] in ("response", "revisit"):
                        rows.append(_record_to_row(fields, block))
                        buffered_bytes += len(block)
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    files = (
        read_index(spark, directory)
        .select("file_name")
        .distinct()
        .repartition(get_shuffle_partitions(spark))
    )
    return files.mapInArrow(read_files, from_arrow_schema(_RECORD_SCHEMA))


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from the response it refers to, whose ``page_id`` is added as ``refers_to``."""
    records = materialize(records)
    is_revisit = col("record_type") == "revisit"
    responses = records.where(~is_revisit)
    revisits = records.where(is_revisit).drop(*columns)
    originals = responses.select("record_id", "page_id", *columns).toDF(
        "refers_to_record", "refers_to", *columns
    )
    referenced = originals.join(
        revisits.select("refers_to_record").distinct(), "refers_to_record", "left_semi"
    )
    resolved = lookup(
        revisits,
        referenced.dropDuplicates(["refers_to_record"]),
        "refers_to_record",
        "left",
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _with_revisit_targets(captures: DataFrame, revisit_bytes: int) -> DataFrame:
    """Add an ``original`` column with the page that each capture revisits, or null if it is not a revisit."""
    page = struct("page_id", "url")
    hashed = captures.withColumn("content", unhex(sha2("payload", 256)))
    duplicates = (
        hashed.where(F.length("payload") >= revisit_bytes)
        .groupBy("content")
        .agg(F.max(page).alias("original"), count("*").alias("pages"))
        .where(col("pages") > 1)
    )
    joined = lookup(hashed, materialize(duplicates.drop("pages")), "content", "left")
    return joined.select(
        *captures.columns,
        when(col("original") != page, col("original")).alias("original"),
    )


def _train_dictionary(
    captures: DataFrame, settings: ArchiveSettings, date: str
) -> bytes:
    fraction = min(1.0, settings.sample_records / max(captures.count(), 1))
    sampled = captures.sample(fraction, seed=0).where(
        F.length("payload") <= MAX_SAMPLE_BYTES
    )
    rows = (
        sampled.orderBy(xxhash64("page_id", "url"))
        .limit(settings.sample_records)
        .toArrow()
        .to_pylist()
    )
    samples = [_build_page_record(date, **row) for row in rows]
    samples += [
        _build_page_record(date, page_id, None, b"")
        for page_id in range(len(samples), MIN_SAMPLES)
    ]
    return zstandard.train_dictionary(
        settings.dictionary_bytes, samples, k=512, d=8, level=settings.level
    ).as_bytes()


def _build_warcinfo_record(file_name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return warc_format.serialize_record(
        fields, b"software: debutcast\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None = None,
) -> bytes:
    digest = _payload_digest(payload)
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(date, page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                date, original["page_id"], original["url"], digest
            ),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    return warc_format.serialize_record(
        fields,
        http_headers.encode() + warc_format.BLANK_LINE + (b"" if original else payload),
    )


def _record_to_row(fields: dict[str, str], block: bytes) -> dict[str, object]:
    payload = (
        block.partition(warc_format.BLANK_LINE)[2]
        if fields["warc-type"] == "response"
        else None
    )
    if (
        payload is not None
        and _payload_digest(payload) != fields["warc-payload-digest"]
    ):
        raise ValueError(
            f"the payload of {fields['warc-record-id']} contradicts its digest"
        )
    return {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "page_id": int(fields["warc-page-id"]) if "warc-page-id" in fields else None,
        "url": fields["warc-target-uri"],
        "refers_to_record": fields.get("warc-refers-to"),
        "payload": payload,
    }


def _record_id(*key_parts: object) -> str:
    """Build a deterministic record id, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode whitespace, control and non-ASCII characters so that a URL cannot corrupt a header."""
    return quote(url or NO_URL, safe=punctuation)

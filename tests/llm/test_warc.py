from __future__ import annotations

import io
import shutil
import struct

import pytest
import zstandard

from debutcast.llm import warc_format
from debutcast.llm.warc import (
    ArchiveSettings,
    read_archive,
    resolve_revisits,
    write_archive,
)
from tests.llm.corpus import as_multiset, documents, generate_text

SCHEMA = "page_id bigint, url string, html string"
PAGE_TEMPLATE = (
    "<html><head><title>Shop</title></head><body><nav>"
    + generate_text(0, 60)
    + "</nav><p>{}</p></body></html>"
)

# Includes synthetic adversarial inputs: a WARC header injected into a URL and a record embedded in a page.
ROWS = [
    *(
        (
            page_id,
            f"https://example.org/{page_id}",
            PAGE_TEMPLATE.format(generate_text(page_id, 40)),
        )
        for page_id in range(100, 200)
    ),
    (1, "https://example.org/a", "é" * 500),
    (3, "https://example.org/c", "é" * 500),
    (3, "https://example.org/c", "é" * 500),
    (None, None, "é" * 500),
    (4, "https://example.org/d", "x" * 999),
    (5, "https://example.org/e", "x" * 999),
    (6, "https://example.org/ü\r\nWARC-Type: revisit", None),
    (7, "", ""),
    (8, "https://example.org/h", "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00"),
    (9, "https://example.org/long", generate_text(9, 200_000)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive") / "crawl 1"
    index_df = write_archive(
        documents(spark, ROWS, SCHEMA),
        str(archive_dir),
        ArchiveSettings(file_bytes=60_000),
    )
    return archive_dir, index_df.collect()


def test_pages_round_trip_and_large_duplicates_reference_last_copy(spark, archive):
    records_df = resolve_revisits(read_archive(spark, str(archive[0])))
    revisits = {1: ("revisit", 3), None: ("revisit", 3)}
    assert as_multiset(
        records_df.select("page_id", "payload", "record_type", "refers_to")
    ) == as_multiset(
        (page_id, (html or "").encode(), *revisits.get(page_id, ("response", None)))
        for page_id, _, html in ROWS
    )
    urls = dict(records_df.select("page_id", "url").collect())
    assert (urls[None], urls[6]) == (
        "about:blank",
        "https://example.org/%C3%BC%0D%0AWARC-Type:%20revisit",
    )


def test_each_record_decompresses_independently_with_file_dictionary(archive):
    archive_dir, index = archive
    bytes_with_dict = bytes_without_dict = 0
    for entry in index:
        content = (archive_dir / entry.file_name).read_bytes()
        magic, dict_size = struct.unpack_from("<II", content)
        dictionary = zstandard.ZstdCompressionDict(content[8 : 8 + dict_size])
        frame = content[entry.offset : entry.offset + entry.length]
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert (
            magic == 0x184D2A5D
            and zstandard.get_frame_parameters(frame).dict_id
            == dictionary.dict_id()
            != 0
        )
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        headers, _ = next(warc_format.read_records(io.BytesIO(content), entry.offset))
        assert headers.get("warc-page-id", "None") == str(entry.page_id)
        if (entry.page_id or 0) >= 100:
            bytes_with_dict = bytes_with_dict + len(frame)
            bytes_without_dict = bytes_without_dict + len(zstandard.compress(record, 6))
    assert bytes_with_dict < 0.6 * bytes_without_dict


def test_read_ignores_orphan_files_from_failed_attempts(spark, archive):
    archive_dir, index = archive
    shutil.copy(archive_dir / index[0].file_name, archive_dir / "left-behind.warc.zst")
    assert read_archive(spark, str(archive_dir)).count() == len(ROWS)


def test_truncated_record_raises():
    record = warc_format.serialize_record({"WARC-Type": "resource"}, b"0123456789")
    with pytest.raises(ValueError, match="cut short"):
        list(warc_format.read_records(io.BytesIO(zstandard.compress(record[:-8]))))


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_write_succeeds_with_too_few_pages_to_train_dictionary(spark, tmp_path, rows):
    write_archive(documents(spark, rows, SCHEMA), str(tmp_path))
    assert resolve_revisits(read_archive(spark, str(tmp_path))).count() == len(rows)

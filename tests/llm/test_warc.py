import hashlib
import struct
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from chargeatlas.llm import jobs
from chargeatlas.llm.warc import WarcArchive
from tests.llm.corpora import to_multiset, table, text_of, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"


def page(number):
    """Build a synthetic (page_id, url, html) row."""
    html = f"<html><nav>{text_of('menu', 150)}</nav><p>{text_of(number, 20)}</p></html>"
    return number, f"http://example.org/{number}", html


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive"
    return (
        WarcArchive.write(
            table(spark, map(page, range(600)), PAGE_SCHEMA),
            str(archive_dir),
            file_bytes=40_000,
        ),
        archive_dir,
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "http://example.org/?a=%20&b", "é😀\x00\r\n\r\nWARC/1.1\r\n"),
        (3, "http://example.org/long", text_of("long", 500_000)),
        *[(4, "http://example.org/twice", "small")] * 2,
    ]
    header_injection_row = (5, "http://example.org/é \r\nWARC-Type: revisit", "x")
    archive = WarcArchive.write(
        with_conflicting_columns(
            table(spark, [*rows, header_injection_row], PAGE_SCHEMA)
        ),
        f"{tmp_path}/warc",
    )
    expected = [
        *rows,
        (5, "http://example.org/%C3%A9%20%0D%0AWARC-Type:%20revisit", "x"),
    ]
    records_df = archive.records().selectExpr(
        "page_id", "url", "string(payload)", "record_type"
    )
    assert to_multiset(records_df) == to_multiset(
        (page_id, url, html or "", "response") for page_id, url, html in expected
    )


def test_duplicate_large_payloads_become_revisits_of_max_page_id(
    spark, tmp_path, nothing_is_small
):
    large_html = "é" * 500
    unique_html = "y" * 2000
    small_html = "x" * 999
    cases = [
        (1, large_html, "revisit", 9),
        (None, large_html, "revisit", 9),
        (9, large_html, "response", None),
        (9, large_html, "revisit", 9),
        (9, large_html, "revisit", 9),
        (2, unique_html, "response", None),
        (3, small_html, "response", None),
        (4, small_html, "response", None),
    ]
    pages_df = table(
        spark, [(page_id, "u", html) for page_id, html, *_ in cases], PAGE_SCHEMA
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    assert to_multiset(jobs.archived_pages(spark, str(tmp_path))) == to_multiset(
        (page_id, len(html.encode()), hashlib.sha1(html.encode()).hexdigest(), *rest)
        for page_id, html, *rest in cases
    )


def test_files_start_with_dictionary_and_store_one_frame_per_record(site):
    archive, archive_dir = site
    index = archive.index().collect()
    size_without_dictionary = 0
    for entry in index:
        content = Path(archive_dir, entry.file).read_bytes()
        magic, size = struct.unpack_from("<II", content)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + size])
        )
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
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
            f"{page(entry.page_id)[2]}\r\n\r\n".encode()
        )
        size_without_dictionary += len(zstandard.compress(record))
    assert len(index) == 600 and len({entry.file for entry in index}) > 3
    assert sum(entry.length for entry in index) < size_without_dictionary / 2


def test_reads_single_record_by_offset(site):
    archive, _ = site
    entry = archive.index().filter("page_id = 77").first()
    assert (
        archive.record_at(entry.file, entry.offset)["payload"].decode() == page(77)[2]
    )


def test_ignores_orphan_files_and_rejects_overwrite(spark, site):
    archive, archive_dir = site
    # Simulate a partially written file left by a failed task attempt.
    Path(archive_dir, "lost.warc.zst").write_bytes(b"cut short")
    with pytest.raises(AnalysisException):
        WarcArchive.write(table(spark, [page(1)], PAGE_SCHEMA), str(archive_dir))
    assert archive.inventory().select("record_id").distinct().count() == 600


def test_reading_truncated_file_raises(spark, tmp_path):
    archive = WarcArchive.write(
        table(spark, [page(1)], PAGE_SCHEMA), f"{tmp_path}/warc"
    )
    entry = archive.index().first()
    with open(tmp_path / "warc" / entry.file, "r+b") as file:
        file.truncate(entry.offset + entry.length // 2)
    with pytest.raises(PythonException, match="does not have the records"):
        archive.records().collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert (
        WarcArchive.write(table(spark, [], PAGE_SCHEMA), f"{tmp_path}/warc")
        .inventory()
        .collect()
        == []
    )

"""Tests for lossless WARC round trips and file format compatibility with other readers."""

from __future__ import annotations

import struct
from pathlib import Path

import pytest
import zstandard

from tests.comparison import rows
from tests.llm.corpus import random_words, text, with_conflicting_columns
from touchpath.functions.times import utc
from touchpath.llm import warc, warc_format
from touchpath.sources.tables import create_literal_df

# Synthetic pages, including a payload that looks like a WARC record and a URL that attempts header injection.
PAGES = [
    *(
        (
            n,
            f"https://site.test/{n}",
            f"<html><body><p>{text(random_words(n, 40, 200))}</p></body></html>",
        )
        for n in range(300)
    ),
    *((n, f"https://copies.test/{n}", "<p>the same</p>") for n in range(300, 450)),
    (450, None, None),
    (451, "", ""),
    (
        452,
        "https://é.test/a b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n😀\x00",
    ),
    (453, "https://long.test/", "a" * 400_000 + text(random_words(0, 50_000))),
]


def table(spark, pages):
    return with_conflicting_columns(
        create_literal_df(
            spark, pages, "page_id long, url string, html string"
        ).repartition(2)
    )


@pytest.fixture(scope="module")
def folder(cluster_spark, tmp_path_factory) -> Path:
    target = tmp_path_factory.mktemp("crawl") / "archives"
    pages_df = table(
        cluster_spark, [*PAGES, PAGES[0], (None, "https://no-id.test/", "lost")]
    )
    warc.write_archives(
        pages_df,
        str(target),
        utc(2024, 1, 1),
        warc.ArchiveConfig(archive_bytes=20_000, dictionary_bytes=4096),
    )
    return target


def test_payloads_round_trip_and_duplicates_become_revisits_of_last_page(
    cluster_spark, folder
):
    records_df = warc.read_archives(cluster_spark, str(folder))
    pages = [PAGES[0], *PAGES]
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    last_id_by_payload = {payload: page_id for page_id, payload in payloads}
    responses_df = records_df.where("record_type = 'response'").select(
        "page_id", "payload"
    )
    assert rows(responses_df) == [
        (page_id, payload)
        for page_id, payload in payloads
        if last_id_by_payload[payload] == page_id
    ]
    assert rows(warc.archive_index(records_df)) == [
        (page_id, len(payload), warc_format.payload_digest(payload))
        + (
            ("response", None)
            if last_id_by_payload[payload] == page_id
            else ("revisit", last_id_by_payload[payload])
        )
        for page_id, payload in payloads
    ]
    expected_urls = [
        "about:blank",
        "about:blank",
        "https://%C3%A9.test/a%20b%0D%0AWARC-Type:%20revisit",
    ]
    assert [
        url
        for (url,) in rows(
            records_df.where("page_id between 450 and 452").select("url")
        )
    ] == expected_urls


def test_records_are_readable_by_offset_with_embedded_dictionary(spark, folder):
    archives = {file.name: file.read_bytes() for file in folder.glob("[!_.]*")}
    assert len(archives) > 2 and all(name.endswith(".warc.zst") for name in archives)
    size_with_dict = size_without_dict = 0
    for row in warc.read_archives(spark, str(folder)).where("page_id < 300").collect():
        data = archives[Path(row.archive).name]
        magic, size = struct.unpack_from("<II", data)
        dictionary = zstandard.ZstdCompressionDict(data[8 : 8 + size])
        frame = data[row.offset :][: row.length]
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert (
            magic == 0x184D2A5D
            and zstandard.get_frame_parameters(frame).dict_id
            == dictionary.dict_id()
            != 0
        )
        assert record.startswith(
            b"WARC/1.1\r\nWARC-Type: response\r\n"
        ) and record.endswith(row.payload + b"\r\n\r\n")
        size_with_dict += len(frame)
        size_without_dict += len(zstandard.compress(record))
    assert size_with_dict < 0.6 * size_without_dict


def test_corrupt_archive_raises_instead_of_returning_partial_results(folder):
    data = bytearray(next(folder.glob("*.zst")).read_bytes())
    truncated = data[:-40]
    data[-20] ^= 0xFF
    for corrupted in (truncated, data):
        with pytest.raises((zstandard.ZstdError, struct.error)):
            list(warc_format.read_archive(memoryview(corrupted)))


def test_builds_dictionary_from_one_empty_page_and_rejects_existing_path(
    spark, tmp_path
):
    target = str(tmp_path / "archives")
    pages_df = table(spark, [(1, None, None), (2, None, "")])
    warc.write_archives(
        pages_df,
        target,
        archiving=warc.ArchiveConfig(min_revisit_bytes=1, sample_pages=1),
    )
    assert (
        rows(warc.read_archives(spark, target).select("record_type", "payload"))
        == [("response", b"")] * 2
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        warc.write_archives(pages_df, target)

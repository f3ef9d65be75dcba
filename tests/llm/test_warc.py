"""Tests for WARC collection format, indexing and round trips, using synthetic pages."""

from __future__ import annotations

import gzip
import re
from io import BytesIO
from pathlib import Path

import pytest

from tests.llm import corpus
from tests.llm.corpus import COLUMNS, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    assert_same_table,
    at,
    data_dir,
    create_df,
    collect_sorted_rows,
)
from tierhouse.llm.queries import archived_pages
from tierhouse.llm.urls import MAX_KEY_CHARACTERS
from tierhouse.llm.warc import WarcCollection, scan_archives
from tierhouse.llm.warc_records import iter_gzip_members, parsed_record

HOSTS = [
    "example.com",
    "a.example.com",
    "example.com.evil.org",
    "example-b.com",
    "hot.org",
]
PAGES = [
    (n, f"https://{HOSTS[n % 5]}/{n * (n % 5 < 4)}", f"<p>{n % 99}" * 240)
    for n in range(400)
]


@pytest.fixture(scope="module")
def collection(strained, tmp_path_factory):
    warc = WarcCollection(strained, str(tmp_path_factory.mktemp("warc") / "a b%20[c]"))
    pages_df = with_conflicting_columns(
        create_df(strained, COLUMNS["pages"], PAGES), "payload", "key", "digest"
    )
    warc.write(pages_df, at("2025-07-01"), file_bytes=10_000, block_lines=7)
    return warc


def test_sample_pages_round_trip(spark):
    input_dir = data_dir("sf0.01")
    expected = corpus.run_reference_sql(input_dir, "archived_pages")
    assert_same_table(archived_pages(spark, input_dir).toArrow(), expected)


def test_edge_case_tied_and_duplicate_pages_round_trip(any_session, tmp_path):
    urls = [
        None,
        "",
        "none",
        "http://h/a b\r\nWARC-Type: x\r\n\r\n",
        "h://É/\u2028" + "x" * 9_000,
    ]
    html_bodies = [
        None,
        "",
        "x" * 999,
        "é" * 500,
        "\r\n\r\nWARC/1.1\r\n\x00" * 99,
        "long" * 300_000,
    ]
    pages = [(n, urls[n % 5], html_bodies[n % 6]) for n in range(-3, 70)]
    pages += [
        *pages[-6:],
        (None, None, html_bodies[3]),
        *[(None, "h://a", "y" * 1_000)] * 2,
    ]
    input_dir = corpus.write_tables(tmp_path, pages=pages)
    expected = corpus.run_reference_sql(input_dir, "archived_pages")
    assert_same_table(archived_pages(any_session, input_dir).toArrow(), expected)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert archived_pages(spark, corpus.write_tables(tmp_path)).isEmpty()


def test_index_lookups_match_full_scan(strained, collection):
    scanned_df = scan_archives(collection.archives()).drop("path", "offset", "length")
    assert_same_rows(
        collection.fetch(create_df(strained, COLUMNS["pages"], PAGES)), scanned_df
    )

    lookup_urls = [
        "http://HOT.org:80/0#top",
        "https://example.com/5",
        "https://example.com/6",
        "z://z",
    ]
    fetched_df = collection.fetch(create_df(strained, "url string", zip(lookup_urls)))
    assert_same_rows(fetched_df.select("page_id"), zip([5, *range(4, 400, 5)]))
    domain_pages_df = collection.fetch_domains(
        create_df(strained, "domain string", zip(["Example.com", None]))
    )
    assert_same_rows(
        domain_pages_df.select("page_id"), [(n,) for n in range(400) if n % 5 < 2]
    )


def test_archives_are_valid_gzip_and_revisits_reference_responses(collection):
    paths = [
        Path(path.removeprefix("file:"))
        for (path,) in collect_sorted_rows(collection.archives())
    ]
    text = b"".join(gzip.decompress(path.read_bytes()) for path in paths).decode()
    assert len(paths) > 10 and text.count("WARC/1.1\r\n") == 400
    assert text.count("WARC-Date: 2025-07-01T00:00:00Z") == 400
    record_ids, referenced_ids = (
        set(re.findall(f"WARC-{header}: (<.*>)", text))
        for header in ("Record-ID", "Refers-To")
    )
    assert len(record_ids) == 400 and set() < referenced_ids < record_ids


def test_lookup_reads_only_matching_index_blocks(spark, tmp_path):
    warc = WarcCollection(spark, str(tmp_path))
    warc.write(create_df(spark, COLUMNS["pages"], PAGES), block_lines=7)
    for shard in (tmp_path / "index").glob("*.cdx.gz"):
        # Corrupt the first block so the lookup fails if it reads it.
        shard.write_bytes(bytes(20) + shard.read_bytes()[20:])
    fetched_df = warc.fetch(
        create_df(spark, "url string", [("https://a.example.com/391",)])
    )
    assert collect_sorted_rows(fetched_df.select("page_id")) == [(391,)]


def test_parses_third_party_records_and_rejects_truncated_records():
    record = b"WARC/1.0\r\nwarc-type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    assert parsed_record(record) == (None, None, "warcinfo", b"hi", None, None, None)
    with pytest.raises(ValueError, match="complete"):
        parsed_record(record[:-5])
    with pytest.raises(ValueError, match="ends within"):
        list(iter_gzip_members(BytesIO((gzip.compress(record) * 2)[:-3])))


def test_fetch_distinguishes_long_urls_with_common_prefix(spark, tmp_path):
    prefix = "https://example.com/" + "x" * (MAX_KEY_CHARACTERS - len("com,example)/"))
    pages = [
        (n, prefix + suffix, "<p>") for n, suffix in enumerate(["", "a", "b", "ab"])
    ]
    warc = WarcCollection(spark, str(tmp_path))
    warc.write(create_df(spark, COLUMNS["pages"], pages))
    fetched_df = warc.fetch(
        create_df(spark, "url string", zip([prefix + "a#top", prefix + "c"]))
    )
    assert collect_sorted_rows(fetched_df.select("page_id")) == [(1,)]
    assert (
        warc.fetch_domains(
            create_df(spark, "domain string", [("example.com",)])
        ).count()
        == 4
    )

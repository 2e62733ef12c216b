"""Test WARC parsing and revisit record resolution. All captures are synthetic."""

from __future__ import annotations

import gzip
from datetime import UTC, datetime, timedelta
from random import Random

from pyspark.sql.functions import col, lit

from labellens.llm.revisits import canonical_url, resolve_revisits
from labellens.llm.warc import DAMAGED, parse_archives, read_archives
from tests.support import assert_same_rows, make_df, collect_by_key

EPOCH = datetime(1969, 12, 28, tzinfo=UTC)


def make_warc_record(warc_type, record_id, url, hour, content, extra=""):
    date = (
        "never"
        if hour is None
        else f"{EPOCH + timedelta(hours=hour):%Y-%m-%dT%H:%M:%SZ}"
    )
    fields = f"WARC-Type: {warc_type}\r\nWARC-Record-ID: {record_id}\r\n"
    fields += f"WARC-Target-URI: {url}\r\nWARC-Date: {date}"
    return (
        f"WARC/1.1\r\n{fields}\r\n{extra}Content-Length: {len(content)}\r\n\r\n".encode()
        + content
        + b"\r\n\r\n"
    )


def make_response_record(
    record_id, url, hour, headers, body=b"body", status=200, extra=""
):
    return make_warc_record(
        "response",
        record_id,
        url,
        hour,
        f"HTTP/1.1 {status} OK\r\n{headers}\r\n\r\n".encode() + body,
        extra,
    )


def make_revisit_record(record_id, url, hour, headers):
    return make_warc_record(
        "revisit",
        record_id,
        url,
        hour,
        f"HTTP/1.1 304 Not Modified\r\n{headers}\r\n\r\n".encode(),
    )


def parse_archive_bytes(spark, archives):
    return parse_archives(
        make_df(spark, zip(archives), "content binary").repartition(3)
    )


def test_reads_plain_gzipped_and_corrupt_archives(spark, tmp_path):
    body = b"\xff\x00\r\n\r\nWARC/1.1\r\n" + b"x" * 5_000_000
    records = [
        make_response_record("a", "u", 0, "X-Long: one\r\n two", body),
        make_warc_record("warcinfo", "b", "", None, b"about"),
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    records_df = read_archives(spark, str(tmp_path)).selectExpr(
        "record_id", "unix_seconds(fetched_at)", "status", "headers.value", "payload"
    )
    assert_same_rows(
        records_df,
        [("a", -4 * 86_400, 200, ["one two"], body), ("b", None, None, [], b"about")]
        * 2,
    )

    corrupt_archives = [
        records[1] + records[0][:300],
        gzip.compress(records[0])[:99],
        b"prose",
        b"",
        None,
    ]
    assert sorted(
        row.warc_type for row in parse_archive_bytes(spark, corrupt_archives).collect()
    ) == [DAMAGED] * 3 + ["warcinfo"]


def test_canonical_urls(spark):
    cases = {
        "HTTP://Example.COM:80": "http://example.com/",
        " <https://a.test:443/Path?b=2&utm_source=x&&a=1#top> ": "https://a.test/Path?a=1&b=2",
        "https://example.com:80/?fbclid=1": "https://example.com:80/",
        "dns:example.com": "dns:example.com",
        " ": None,
        None: None,
    }
    urls_df = make_df(spark, zip(cases), "url string")
    assert dict(urls_df.select("url", canonical_url(col("url"))).collect()) == cases


def test_resolves_revisits_by_cache_validator_and_merges_only_allowed_headers(spark):
    url = "http://example.com/"
    stored_headers = (
        'ETag: "1"\r\nLast-Modified: Mon\r\nContent-Length: 4\r\nVary: a\r\nVary: b'
    )
    revisit_headers = 'etag: "1"\r\nVARY: c\r\nAge: 5\r\nContent-Length: 0\r\n'
    revisit_headers += "Connection: close, X-Hop\r\nX-Hop: 1"
    cases = {
        "merged": ("HTTP://EXAMPLE.com#x", 99, revisit_headers, "resolved"),
        "weak": (url, 99, 'ETag: W/"1"', "resolved"),
        "dated": (url, 99, "Last-Modified: Mon", "resolved"),
        "tag outranks date": (
            url,
            99,
            'ETag: "0"\r\nLast-Modified: Mon',
            "validator_mismatch",
        ),
        "strong needs strong": (url + "weak", 99, 'ETag: "1"', "validator_mismatch"),
        "bare": (url, 99, "Age: 1", "no_validator"),
        "same instant": (url, 0, 'ETag: "0"', "no_earlier_response"),
        "other scheme": (
            "https://example.com/",
            99,
            'ETag: "1"',
            "no_earlier_response",
        ),
        "no url": ("", 99, 'ETag: "1"', "unusable"),
        "no time": (url, None, 'ETag: "1"', "unusable"),
    }
    archives = [
        make_response_record("old", url, 0, 'ETag: "0"'),
        *[make_response_record("source", url, 1, stored_headers)] * 2,
        make_response_record("partial", url, 2, 'ETag: "1"', status=206),
        make_response_record(
            "cut", url, 3, 'ETag: "1"', extra="WARC-Truncated: length\r\n"
        ),
        make_response_record("undated", url, None, 'ETag: "1"'),
        make_response_record("weakly tagged", url + "weak", 0, 'ETag: W/"1"'),
        *(make_revisit_record(name, *case[:3]) for name, case in cases.items()),
    ]
    conflicting_columns = {
        name: lit("clash")
        for name in ("canonical_url", "source", "source_at", "day", "outcome")
    }
    actual = collect_by_key(
        resolve_revisits(
            parse_archive_bytes(spark, archives).withColumns(conflicting_columns)
        ),
        "record_id",
    )
    assert {name: row.outcome for name, row in actual.items()} == {
        name: case[3] for name, case in cases.items()
    }
    assert all(
        (row.payload == b"body") == (row.outcome == "resolved")
        for row in actual.values()
    )
    assert actual["merged"].source_record_id == "source"
    assert actual["merged"].headers == [
        *(("last-modified", "Mon"), ("content-length", "4")),
        *(("etag", '"1"'), ("vary", "c"), ("age", "5")),
    ]


def test_matches_latest_prior_response_across_days_and_tied_timestamps(spark):
    rng = Random(1)

    def generate_captures(count):
        urls = (
            f"http://example.com/{max(rng.randrange(-20, 20), 0)}" for _ in range(count)
        )
        return [(f"r{i:03}", url, rng.randrange(400)) for i, url in enumerate(urls)]

    responses = generate_captures(120)
    revisits = generate_captures(200) * 2
    archives = [
        make_response_record(*capture, "ETag: x", capture[0].encode())
        for capture in responses
    ]
    archives += [make_revisit_record(*capture, "ETag: x") for capture in revisits]
    expected = [
        (
            record_id,
            max(
                (
                    (src_hour, src_id)
                    for src_id, src_url, src_hour in responses
                    if src_url == url and src_hour < hour
                ),
                default=(0, None),
            )[1],
        )
        for record_id, url, hour in revisits
    ]
    assert_same_rows(
        resolve_revisits(parse_archive_bytes(spark, archives)).selectExpr(
            "record_id", "string(payload)"
        ),
        expected,
    )

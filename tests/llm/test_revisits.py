"""All records and URLs in this file are synthetic test data."""

import random
from datetime import UTC, datetime, timedelta

import pytest

from tallyhouse.llm.revisits import resolve_revisits
from tallyhouse.llm.warc import parse_records, with_canonical_url
from tallyhouse.operators import ordered
from tests.llm.support import (
    LONG_TEXT,
    frame,
    sort_nulls_first,
    add_conflicting_columns,
)
from tests.support import collect_dicts, collect_sorted_tuples

RECORD_SCHEMA = """record_id string, warc_type string, target_uri string, captured_at timestamp, profile string,
    is_truncated boolean, status int, headers array<struct<name: string, value: string>>, payload binary"""
REVISIT_PROFILE_PREFIX = "http://netpreserve.org/warc/1.1/revisit/"
LARGE_PAYLOAD = random.Random(0).randbytes(20_000_000)


def day(offset: int | None) -> datetime | None:
    return (
        None
        if offset is None
        else datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=offset)
    )


def fields(headers: dict[str, str]) -> list[dict] | None:
    return [
        {"name": name.replace("_", "-"), "value": value}
        for name, value in headers.items()
    ] or None


def response(
    record_id,
    path,
    day_offset,
    payload=b"body",
    status=200,
    is_truncated=None,
    **headers,
):
    url = path and f"http://a.test/{path}"
    return (
        record_id,
        "response",
        url,
        day(day_offset),
        None,
        is_truncated,
        status,
        fields(headers),
        payload,
    )


def revisit(record_id, path, day_offset, profile="server-not-modified", **headers):
    url = path and f"HTTP://A.test:80/{path}#top"
    return (
        record_id,
        "revisit",
        url,
        day(day_offset),
        REVISIT_PROFILE_PREFIX + profile,
        False,
        None,
        fields(headers),
        None,
    )


def test_canonicalises_urls(spark):
    expected = {
        " HTTPS://User@Example.TEST.:443 ": "https://example.test/",
        "http://a.test:8080/A/./b/../c/..?z=1&utm_source=x&a=2&#frag": "http://a.test:8080/A/?a=2&z=1",
        "http://a.test/%7euser/%2f%e2%82%ac/100%?gclid=1": "http://a.test/~user/%2F%E2%82%AC/100%",
        "http://a.test:443/../x//y?": "http://a.test:443/x//y",
        "http://a.test/?q=why?": "http://a.test/?q=why?",
        "http://[::1]:80/x": "http://[::1]/x",
        "not a url": None,
        None: None,
    }
    urls_df = frame(spark, [(url,) for url in expected], "target_uri string")
    assert (
        dict(collect_sorted_tuples(with_canonical_url(urls_df), "target_uri url"))
        == expected
    )


def test_parses_records_and_preserves_payload_bytes(spark):
    payload = b"\xff\x00binary\r\n\r\nmore"
    http_block = (
        'HTTP/1.1 200 OK\r\nETag: "é:1"\r\nVary: a,\r\n\tb\r\n\r\n'.encode() + payload
    )
    warc_header = "WARC/1.0\r\nwarc-type: Response\r\nWARC-Record-ID: <urn:1>\r\nWARC-Target-URI: <http://a.test/é>\r\n"
    warc_header += (
        f"WARC-Date: 2025-01-03T00:00:00Z\r\nContent-Length: {len(http_block)}\r\n\r\n"
    )
    record = warc_header.encode() + http_block + b"\r\n\r\n"
    raw_df = frame(
        spark, [(record,), (record[:-9],), (b"junk",), (None,)], "record binary"
    )
    valid_row, truncated_row, *malformed_rows = collect_dicts(parse_records(raw_df))
    headers = fields({"ETag": '"é:1"', "Vary": "a, b"})
    assert valid_row.pop("payload") == payload
    assert tuple(valid_row.values()) == (
        "<urn:1>",
        "response",
        "http://a.test/é",
        day(2),
        None,
        False,
        200,
        headers,
    )
    assert truncated_row["is_truncated"] and [
        row["warc_type"] for row in malformed_rows
    ] == [None, None]


CASES = {
    "the latest earlier": (
        [
            response("old", "a", 1),
            response("new", "a", 2, b"new"),
            response("tie", "a", 3),
            response("late", "a", 4),
        ],
        revisit("the latest earlier", "a", 3),
        ("resolved", "none", "new", b"new"),
    ),
    "only complete responses": (
        [
            response("full", "b", 1, LONG_TEXT.encode()),
            response("error", "b", 2, status=503),
            response("cut", "b", 3, is_truncated=True),
            response("lost", "b", 4, None),
            response("undated", "b", None),
        ],
        revisit("only complete responses", "b", 5),
        ("resolved", "none", "full", LONG_TEXT.encode()),
    ),
    "no falling back": (
        [
            response("v1", "c", 1, ETag='"1"'),
            response("v2", "c", 2, ETag='"2"', Last_Modified="Mon"),
        ],
        revisit("no falling back", "c", 3, etag='"1"', Last_Modified="Mon"),
        ("validator_mismatch", "etag", "v2", None),
    ),
    "weak confirms strong": (
        [response("strong", "d", 1, b"", ETag='"1"')],
        revisit("weak confirms strong", "d", 2, ETag='W/"1"'),
        ("resolved", "etag", "strong", b""),
    ),
    "strong does not confirm weak": (
        [response("weak", "e", 1, ETag='W/"1"')],
        revisit("strong does not confirm weak", "e", 2, ETag='"1"'),
        ("validator_mismatch", "etag", "weak", None),
    ),
    "by date": (
        [response("dated", "f", 1, ETag='"1"', Last_Modified="Mon")],
        revisit("by date", "f", 2, Last_Modified="Mon"),
        ("resolved", "last-modified", "dated", b"body"),
    ),
    "one instant in two old formats": (
        [response("asctime", "k", 1, Last_Modified="Sun Nov  6 08:49:37 1994")],
        revisit(
            "one instant in two old formats",
            "k",
            2,
            Last_Modified="Sunday, 06-Nov-94 08:49:37 GMT",
        ),
        ("resolved", "last-modified", "asctime", b"body"),
    ),
    "a large payload and a short year": (
        [
            response(
                "large",
                "l",
                1,
                LARGE_PAYLOAD,
                Last_Modified="Sat, 25 Jan 2025 00:00:00 GMT",
            )
        ],
        revisit(
            "a large payload and a short year",
            "l",
            2,
            Last_Modified="Saturday, 25-Jan-25 00:00:00 GMT",
        ),
        ("resolved", "last-modified", "large", LARGE_PAYLOAD),
    ),
    "a second apart": (
        [],
        revisit("a second apart", "l", 2, Last_Modified="Sat Jan 25 00:00:01 2025"),
        ("validator_mismatch", "last-modified", "large", None),
    ),
    "an unreadable date": (
        [],
        revisit(
            "an unreadable date", "l", 2, Last_Modified="Sat, 99 Jan 2025 00:00:00 GMT"
        ),
        ("validator_mismatch", "last-modified", "large", None),
    ),
    "nothing confirmed": (
        [],
        revisit("nothing confirmed", "f", 2),
        ("unvalidated", "none", "dated", None),
    ),
    "nothing to compare with": (
        [response("bare", "g", 1)],
        revisit("nothing to compare with", "g", 2, ETag='"1"'),
        ("validator_mismatch", None, "bare", None),
    ),
    "tied and repeated responses": (
        [
            response("y", "h", 1, b"y"),
            response("x", "h", 1),
            response("y", "h", 1, b"y"),
            response(None, "h", 1),
        ],
        revisit("tied and repeated responses", "h", 2),
        ("resolved", "none", "y", b"y"),
    ),
    "a plain 304": (
        [response(None, "i", 1, b"unnamed")],
        response("a plain 304", "i", 2, b"", 304),
        ("resolved", "none", None, b"unnamed"),
    ),
    "too early": (
        [response("after", "j", 2)],
        revisit("too early", "j", 1),
        ("no_earlier_response", None, None, None),
    ),
    "no URL": (
        [response("nowhere", None, 1)],
        revisit("no URL", None, 2),
        ("unusable", None, None, None),
    ),
    "no time": ([], revisit("no time", "a", None), ("unusable", None, None, None)),
}


@pytest.fixture(scope="module")
def resolved(spark):
    records = [
        record
        for responses, revisit_record, _ in CASES.values()
        for record in (*responses, revisit_record)
    ]
    duplicated_revisit = revisit(
        "merge",
        "m",
        2,
        content_length="0",
        cache_control="new",
        Connection="a, X-Hop",
        X_Hop="1",
        Age="3",
    )
    records += [
        response(
            "stored",
            "m",
            1,
            Content_Length="4",
            Cache_Control="old",
            Server="s",
            X_Hop="stored",
        ),
        *2 * [duplicated_revisit],
        revisit("another profile", "m", 2, profile="identical-payload-digest"),
        (None,) * 9,
    ]
    return collect_dicts(
        resolve_revisits(add_conflicting_columns(frame(spark, records, RECORD_SCHEMA)))
    )


@pytest.mark.parametrize("name", CASES)
def test_revisit_resolves_to_expected_outcome(resolved, name):
    case_rows = [row for row in resolved if row["record_id"] == name]
    assert [
        (row["outcome"], row["validator"], row["response_id"], row["payload"])
        for row in case_rows
    ] == [CASES[name][2]]


def test_updates_only_allowed_headers_and_returns_one_row_per_revisit(resolved):
    merged_headers = fields(
        {
            "Content-Length": "4",
            "Server": "s",
            "X-Hop": "stored",
            "cache-control": "new",
            "Age": "3",
        }
    )
    assert [row["headers"] for row in resolved if row["record_id"] not in CASES] == [
        merged_headers,
        merged_headers,
    ]


def test_skewed_url_spanning_many_blocks_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_BLOCK", 64)
    rng = random.Random(1)
    responses = [(f"r{n}", rng.choice("hhxyz"), rng.randrange(300)) for n in range(12)]
    revisits = [
        (f"v{n}", rng.choice("hhhhhxyzq"), rng.randrange(900)) for n in range(1500)
    ]
    records = [response(*args, args[0].encode()) for args in responses] + [
        revisit(*args) for args in revisits
    ]
    expected = []
    for revisit_id, path, revisit_day in revisits:
        earlier_responses = [
            (response_day, response_id)
            for response_id, response_path, response_day in responses
            if response_path == path and response_day < revisit_day
        ]
        _, latest_id = max(earlier_responses, default=(0, None))
        expected.append((revisit_id, latest_id and latest_id.encode()))
    assert collect_sorted_tuples(
        resolve_revisits(frame(spark, records, RECORD_SCHEMA)), "record_id payload"
    ) == sort_nulls_first(expected)


def test_empty_input_returns_no_rows(spark):
    assert resolve_revisits(frame(spark, [], RECORD_SCHEMA)).collect() == []

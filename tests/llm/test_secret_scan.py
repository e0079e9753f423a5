"""All credentials, accounts and hosts in this file are synthetic test data."""

import random
import re

import pytest

from tallyhouse.llm.secret_scan import (
    SECRET,
    STRONG_DETECTORS,
    WEAK_DETECTORS,
    scan_secrets,
)
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, frame, sort_nulls_first
from tests.support import collect_dicts, collect_sorted_tuples

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0" * 3
FAKE_SECRET = "madeUp/Secret0" * 3
FAKE_HEX_TOKEN = "0123456789abcdef" * 2

CASES = {
    "a weak secret alone": (f"see {FAKE_SECRET} here", []),
    "weak parts on the same side": ("user=anna host=db.example.test", []),
    "a weak secret beside a key id": (
        f"{FAKE_ACCESS_KEY}\n{FAKE_SECRET}",
        [("access", FAKE_ACCESS_KEY), ("opaque", FAKE_SECRET)],
    ),
    "in another paragraph": (
        f"{FAKE_ACCESS_KEY}\r\n \r\n{FAKE_SECRET}",
        [("access", FAKE_ACCESS_KEY)],
    ),
    "in another section": ("[a]\nuser=anna\n[b]\npwd=abc", []),
    "just within reach": (
        f"{FAKE_SECRET}{' ' * 256}{FAKE_ACCESS_KEY}",
        [("opaque", FAKE_SECRET), ("access", FAKE_ACCESS_KEY)],
    ),
    "just out of reach": (
        f"{FAKE_SECRET}{' ' * 257}{FAKE_ACCESS_KEY}",
        [("access", FAKE_ACCESS_KEY)],
    ),
    "a connection string": (
        "Server=db.example.test:1433;User Id=anna;Pwd=x!y;",
        [
            ("endpoint", "db.example.test:1433"),
            ("account", "anna"),
            ("password", "x!y"),
        ],
    ),
    "a URL": (
        "postgres://anna:s3!cr@db.example.test/app",
        [
            ("account", "anna"),
            ("password", "s3!cr"),
            ("endpoint", "db.example.test/app"),
        ],
    ),
    "a part does not complete itself": (f"https://example.test/{FAKE_SECRET}", []),
    "one value of two kinds": (
        f'\U0001f600 TOKEN = "{FAKE_HEX_TOKEN}"',
        [("assign", FAKE_HEX_TOKEN), ("hex", FAKE_HEX_TOKEN)],
    ),
    "a short match still uses up its text": ("token=token: abcdefgh", []),
    "the end of a very long text": (
        f"{LONG_TEXT} api_key:abcdef",
        [("assign", "abcdef")],
    ),
}


def reference_scan(text: str, max_distance: int) -> list[tuple[str, int, int]]:
    """Apply the ``scan_secrets`` rules by brute force, comparing all pairs of candidate matches."""
    matches = sorted(
        (match.start(1), detector_index, match.end(1), detector)
        for detector_index, detector in enumerate(STRONG_DETECTORS + WEAK_DETECTORS)
        for match in re.finditer(detector.pattern, text, re.ASCII)
        if len(match[1]) >= detector.shortest
    )
    scope_boundaries = [
        match.start() for match in re.finditer(r"\n(?=[ \t\r]*(\n|\[.+\]))", text)
    ]
    candidates = [
        (detector, start, end, sum(position < start for position in scope_boundaries))
        for index, (start, _, end, detector) in enumerate(matches)
        if detector in STRONG_DETECTORS
        or all(end > earlier_match[2] for earlier_match in matches[:index])
    ]
    return [
        (detector.kind, start, end)
        for detector, start, end, scope in candidates
        if detector in STRONG_DETECTORS
        or any(
            (other_detector.role == SECRET) != (detector.role == SECRET)
            and other_scope == scope
            and other_start - max_distance <= end
            for other_detector, other_start, other_end, other_scope in candidates
            if start <= other_end + max_distance
        )
    ]


def collect_spans(
    spark, texts: list[str], **options
) -> list[list[tuple[str, int, int]]]:
    rows = sorted(
        collect_dicts(scan_secrets(frame(spark, enumerate(texts)), **options)),
        key=lambda row: row["doc_id"],
    )
    return [
        [(span["kind"], span["start"], span["end"]) for span in row["spans"]]
        for row in rows
    ]


@pytest.fixture(scope="module")
def worked(spark):
    return dict(zip(CASES, collect_spans(spark, [text for text, _ in CASES.values()])))


@pytest.mark.parametrize("name", CASES)
def test_detects_expected_spans(worked, name):
    text, expected = CASES[name]
    assert [(kind, text[start:end]) for kind, start, end in worked[name]] == expected


def test_interval_join_matches_all_pairs_comparison(spark):
    rng = random.Random(1)
    fragments = [
        FAKE_ACCESS_KEY,
        FAKE_SECRET,
        FAKE_HEX_TOKEN,
        "user=bob",
        "pwd=abc",
        "secret: 'abcdefg'",
        "token=",
        "http://a.test",
        "AKIA1",
        "é😀",
    ]
    separators = ["", " ", "\n", "\n\n", "\n[x]\n", " " * 19, " . " * 11]
    texts = [
        "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(n % 25))
        for n in range(300)
    ]
    assert collect_spans(spark, texts, reach=20) == [
        reference_scan(text, 20) for text in texts
    ]


def test_returns_empty_spans_for_every_edge_case_row(odd_docs):
    assert collect_sorted_tuples(
        scan_secrets(odd_docs), "doc_id spans"
    ) == sort_nulls_first((doc_id, []) for doc_id, _, _ in EDGE_CASE_ROWS)


def test_rows_with_duplicate_ids_are_scanned_independently(spark):
    result_df = scan_secrets(
        frame(
            spark,
            [
                (1, FAKE_ACCESS_KEY),
                (1, FAKE_SECRET),
                (None, FAKE_ACCESS_KEY),
                (None, FAKE_ACCESS_KEY),
            ],
        )
    )
    counts_df = result_df.selectExpr("doc_id", "size(spans) AS found")
    assert collect_sorted_tuples(counts_df, "doc_id found") == [
        (None, 1),
        (None, 1),
        (1, 0),
        (1, 1),
    ]


def test_empty_input_returns_no_rows(no_docs):
    assert scan_secrets(no_docs).collect() == []


def test_section_header_of_any_length_starts_a_new_scope(spark):
    spans_with_header, spans_without_header = collect_spans(
        spark,
        [f"user=anna\n[{'x' * 10_000}{closing_char}\npwd=abc" for closing_char in "])"],
        reach=20_000,
    )
    assert spans_with_header == [] and len(spans_without_header) == 2

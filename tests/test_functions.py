import hashlib
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest

from tallyhouse.functions.keys import hash_key, row_hash, hash_bucket
from tallyhouse.functions.money import prorate, safe_divide, safe_divide_signed
from tallyhouse.functions.sql import concat_distinct, literal
from tallyhouse.operators.frames import constant_rows
from tallyhouse.sources.staging import CASTS, ColumnKind
from tests.plain_python import typed

# Synthetic test strings, including deliberately malformed values.
EDGE_CASE_VALUES = [
    None,
    "",
    "   ",
    "0.00",
    " 12 ",
    "1,250.00",
    "125e-2",
    "1E3",
    "+.5",
    "5.",
    "-0.00005",
    "0.000049",
    "(12.00)",
    "NaN",
    "Infinity",
    "1d",
    "0x10",
    "1_000",
    "\t12",
    "12\n",
    "١٢",
    ", 5",
    "1e",
    "e5",
    "-",
    ".",
    "1.2.3",
    "1e-400",
    "1e400",
    "99999999999999.9999",
    "99999999999999.99995",
    "2147483647.4",
    "2147483647.5",
    "-2147483648.4",
    "2.49995",
    "2025-3-7",
    " 2025-03-07 ",
    "2025-02-30",
    "2024-02-29",
    "2025-03-07 00:00:00",
    "2025-03-07T",
    "07/03/2025",
    "2025",
    "2025-3",
    "2025-13",
    "202503",
    "0000-01-01",
    "0001-01-01",
    "9999-12-31",
    "+2025-03-07",
    "2025-03-07\n",
    "12025-03-07",
    "TRUE",
    " y",
    "No",
    "1.0",
    "on",
    "t\t",
    " mixed Case ",
    "cust-1",
]


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", ColumnKind)
def test_casts_match_python_reference(spark, kind, ansi):
    rng = Random(5)
    values = EDGE_CASE_VALUES + [
        "".join(rng.choices("0123456789-+., ", k=rng.randrange(1, 9)))
        for _ in range(400)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    df = constant_rows(session, "raw string", [[value] for value in values])
    assert dict(df.selectExpr("raw", CASTS[kind]("raw")).collect()) == {
        value: typed(value, kind) for value in values
    }


@pytest.mark.parametrize("places", [2, 6])
def test_prorate_rounds_exact_quotient_once(spark, places):
    rng = Random(3)
    cases = [
        ("1", "1", "200"),
        ("-1", "1", "200"),
        ("1", "49999999", "10000000000"),
        ("99999999999999", "-9999999", "0.006"),
    ]
    cases += [
        [f"{rng.randrange(-10**digits, 10**digits) or 1}e-4" for digits in (14, 9, 10)]
        for _ in range(200)
    ]
    rows = [tuple(map(Decimal, case)) for case in cases]
    df = constant_rows(spark, "a decimal(38,4), b decimal(18,4), c decimal(28,4)", rows)
    for a, b, c, result in df.selectExpr("*", prorate("a", "b", "c", places)).collect():
        exact = Fraction(a) * Fraction(b) / Fraction(c) * 10**places
        assert Fraction(result) * 10**places == int(abs(exact) + Fraction(1, 2)) * (
            1 if exact > 0 else -1
        )


def test_safe_divide_handles_zero_negative_and_null_divisors(spark):
    df = constant_rows(
        spark, "n decimal(18,4), d decimal(18,4)", [(1, 4), (1, 0), (1, -4), (1, None)]
    )
    ratios = df.selectExpr(
        safe_divide("n", "d"),
        safe_divide("n", "d", otherwise="0"),
        safe_divide_signed("n", "d"),
    ).collect()
    assert list(map(tuple, ratios)) == [
        (0.25, 0.25, 0.25),
        (None, 0, None),
        (None, 0, -0.25),
        (None, 0, None),
    ]


def test_row_hash_is_md5_of_compact_json(spark):
    df = constant_rows(
        spark,
        "a string, b string, c string, d string",
        [(" x ", None, "", 'é/"\\\n\x1f📎')],
    )
    assert df.selectExpr(row_hash(df.columns)).first()[0] == md5(
        '["x","<NULL>","","é/\\"\\\\\\n\\u001F📎"]'
    )


def test_keys_hash_iso_dates_and_fall_back_to_unassigned(spark):
    df = constant_rows(spark, "day date, code string", [(date(2025, 3, 7), None)])
    keys = df.selectExpr(
        hash_key("day"), hash_key("code"), hash_bucket("'A'", 10000)
    ).first()
    assert tuple(keys) == (
        md5("2025-03-07"),
        md5("UNASSIGNED"),
        int(md5("A")[:8], 16) % 10000,
    )


@pytest.mark.parametrize(
    "value",
    [
        'it\'s \\ "so"\n',
        "${spark.app.name}",
        Decimal("1E-7"),
        -3,
        0.1,
        True,
        date(2024, 2, 29),
        None,
    ],
)
def test_literals_round_trip(spark, value):
    assert spark.sql(f"SELECT {literal(value)}").first()[0] == value


def test_timestamp_literals_preserve_time_zone(spark):
    timestamp = datetime(2026, 6, 3, 12, tzinfo=UTC)
    assert (
        spark.sql(f"SELECT unix_seconds({literal(timestamp)})").first()[0]
        == timestamp.timestamp()
    )


def test_concat_distinct_deduplicates_sorts_and_returns_null_when_empty(spark):
    df = constant_rows(
        spark,
        "label string, nothing string",
        [("b", None), ("a", None), ("b", None), (None, None)],
    )
    assert tuple(
        df.selectExpr(
            concat_distinct("label", " | "), concat_distinct("nothing", " | ")
        ).first()
    ) == ("a | b", None)

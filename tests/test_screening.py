"""Tests that screening skips passing data tests and always flags failing ones."""

import random

import pytest

from tallyhouse.operators.expectations import (
    accepted_values,
    not_null,
    relationship,
    rule,
    unique,
)
from tallyhouse.operators.frames import constant_rows
from tallyhouse.operators.screening import screen_expectations

PETS_SCHEMA = "id int, name string, owner_id int"
ROW_LEVEL_TESTS = [
    *not_null("id"),
    accepted_values("name", ["Rex", "Tom"]),
    rule("ids are small", "coalesce(id, 0) < 9"),
]
OWNER_RELATIONSHIP_TEST = relationship("owner_id", "owners", "id")
DATA_TESTS = [
    unique("id"),
    unique("name, owner_id"),
    OWNER_RELATIONSHIP_TEST,
    *ROW_LEVEL_TESTS,
]


@pytest.mark.parametrize(
    ("pets", "suspect"),
    [
        pytest.param([], [], id="no rows"),
        pytest.param(
            [(1, "Rex", 7), (2, "Tom", 7), (3, None, None)],
            [],
            id="sound rows and a null reference",
        ),
        pytest.param(
            [(1, "Rex", 7), (1, "Tom", 7)], [unique("id")], id="a repeated key"
        ),
        pytest.param(
            [(1, None, None), (2, None, None)],
            [unique("name, owner_id")],
            id="a repeated key of nulls",
        ),
        pytest.param(
            [(1, "Rex", 7), (2, "Tom", 1)],
            [OWNER_RELATIONSHIP_TEST],
            id="an orphan that is a key elsewhere",
        ),
        pytest.param(
            [(1, "Rex", 7), (9, "Tom", 7)], ROW_LEVEL_TESTS, id="a broken rule"
        ),
    ],
)
def test_flags_only_expectations_that_may_fail(spark, pets, suspect):
    tables = {
        "pets": constant_rows(spark, PETS_SCHEMA, pets),
        "owners": constant_rows(spark, "id long", [(7,), (None,)]),
    }
    flagged = screen_expectations(
        tables, {"pets": DATA_TESTS, "owners": [unique("id")]}
    )
    assert flagged == ({"pets": suspect} if suspect else {})


def test_screening_matches_python_reference_on_random_tables(spark):
    rng = random.Random(1)
    values = [None, *range(6)]
    table_rows = {
        f"t{n}": [tuple(rng.choices(values, k=2)) for _ in range(rng.randrange(5))]
        for n in range(24)
    }
    parents = {name: rng.choice(list(table_rows)) for name in table_rows}
    data_tests = {
        name: [unique("id"), relationship("link", parents[name], "id"), *not_null("id")]
        for name in table_rows
    }

    def get_failing_tests(name):
        ids, parent_ids = (
            [row[0] for row in table_rows[table]] for table in (name, parents[name])
        )
        failure_flags = (
            len(set(ids)) < len(ids),
            any(fk not in (None, *parent_ids) for _, fk in table_rows[name]),
            None in ids,
        )
        return [test for test, failed in zip(data_tests[name], failure_flags) if failed]

    tables = {
        name: constant_rows(spark, "id int, link int", rows)
        for name, rows in table_rows.items()
    }
    expected = {
        name: get_failing_tests(name) for name in table_rows if get_failing_tests(name)
    }
    assert 5 < len(expected) < len(table_rows)
    assert screen_expectations(tables, data_tests) == expected


def test_table_without_expectations_is_not_read():
    assert screen_expectations({}, {"pets": []}) == {}

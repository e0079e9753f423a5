from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import checks, ordered
from tallyhouse.operators.expectations import (
    accepted_values,
    find_failures,
    not_null,
    relationship,
    rule,
    unique,
)
from tallyhouse.operators.frames import constant_rows, filter_without_pushdown
from tallyhouse.operators.hierarchy import roll_up
from tallyhouse.operators.joins import lookup, orphans
from tallyhouse.operators.months import forward_fill_months, explode_months, fill_months
from tallyhouse.operators.ordered import top, with_preceding_aggregates
from tests.support import collect_sorted_tuples

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def test_lookup_keeps_every_row_and_never_matches_null(spark):
    df = constant_rows(
        spark, "id int, key string", [(1, "a"), (2, "a"), (3, "b"), (4, None)]
    )
    lookup_df = constant_rows(spark, "key string, value int", [("a", 10), (None, 99)])
    assert collect_sorted_tuples(lookup(df, lookup_df, "key"), "id value") == [
        (1, 10),
        (2, 10),
        (3, None),
        (4, None),
    ]
    assert collect_sorted_tuples(orphans(df, "key", lookup_df, "key"), "id") == [
        (3,),
        (4,),
    ]


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        lookup(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), "id")


def test_filter_without_pushdown_drops_rows_where_predicate_is_false_or_null(spark):
    df = constant_rows(spark, "n int", [(1,), (2,), (None,)])
    assert collect_sorted_tuples(filter_without_pushdown(df, "n > 1"), "n") == [(2,)]


def test_explode_months_drops_empty_and_null_ranges(spark):
    ranges_df = constant_rows(
        spark,
        "id int, a date, b date",
        [(1, JANUARY, FEBRUARY), (2, MARCH, JANUARY), (3, None, MARCH)],
    )
    assert collect_sorted_tuples(
        explode_months(ranges_df, "a", "b"), "id month months_elapsed"
    ) == [(1, JANUARY, 0), (1, FEBRUARY, 1)]


def test_forward_fill_months_uses_latest_row_per_month(spark):
    changes_df = constant_rows(
        spark,
        "key int, month date, step int",
        [(1, JANUARY, 1), (1, JANUARY, 2), (1, MARCH, 3)],
    )
    filled_df = forward_fill_months(
        changes_df, "key", "DATE '2024-04-01'", order="month, step"
    )
    assert collect_sorted_tuples(filled_df, "month step") == [
        (JANUARY, 2),
        (FEBRUARY, 2),
        (MARCH, 3),
        (date(2024, 4, 1), 3),
    ]


def test_fill_months_generates_all_key_month_currency_combinations(spark):
    df = constant_rows(
        spark,
        "account int, currency string, month date, net int",
        [(1, "GBP", JANUARY, 5), (2, "USD", MARCH, 7)],
    )
    filled_rows = collect_sorted_tuples(
        fill_months(df, "account", ["net"], in_every="currency"),
        "account currency month net",
    )
    assert len(filled_rows) == 12
    assert [row for row in filled_rows if row[3]] == [
        (1, "GBP", JANUARY, 5),
        (2, "USD", MARCH, 7),
    ]


def test_preceding_aggregates_match_window_functions_when_hot_key_spans_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(ordered, "ROWS_PER_BLOCK", 64)
    df = spark.range(3000).selectExpr(
        "if(id % 3 < 2, 500, id % 700) AS key", "nullif(id % 5, 0) AS day", "id"
    )
    result_df = with_preceding_aggregates(
        df, "key", ["day", "id"], earlier=("sum", "1"), prior=("max", "struct(day, id)")
    )
    window = "OVER (PARTITION BY key ORDER BY day, id)"
    expected_df = df.selectExpr(
        "id", f"row_number() {window} - 1 AS earlier", f"lag(id) {window} AS prior_id"
    )
    assert collect_sorted_tuples(
        result_df, "id earlier prior.id"
    ) == collect_sorted_tuples(expected_df, "id earlier prior_id")


def test_top_breaks_ties_overall_and_per_group(spark):
    df = constant_rows(
        spark,
        "team string, name string, score int",
        [("x", "b", 5), ("x", "a", 5), ("y", "c", 1)],
    )
    assert collect_sorted_tuples(
        top(df, 2, F.desc("score"), "name"), "position name"
    ) == [(1, "a"), (2, "b")]
    assert collect_sorted_tuples(
        top(df, 1, F.desc("score"), "name", per="team"), "position name"
    ) == [(1, "a"), (1, "c")]


@pytest.mark.parametrize("chain_length", [1, 4, 5, 70])
def test_roll_up_matches_reference_traversal(spark, chain_length):
    rng = Random(chain_length)
    parents = {node: node - 1 if node else None for node in range(chain_length)}
    parents |= {100: 100, 101: 102, 102: 103, 103: 101, 104: 101, 110: 999, 111: 110}
    parents |= {node: rng.choice(list(parents)) for node in range(200, 260)}

    def find_path_to_root(node: int) -> list[int] | None:
        path = [node]
        while parents[path[-1]] in parents:
            if parents[path[-1]] in path:
                return None
            path.append(parents[path[-1]])
        return path

    paths = {node: find_path_to_root(node) for node in parents}
    expected = [
        (
            (
                node,
                path[-1],
                len(path) - 1,
                path[-1] == 110,
                sum(
                    other_node
                    for other_node, other_path in paths.items()
                    if node in (other_path or ())
                ),
            )
            if path
            else (node, None, None, None, None)
        )
        for node, path in sorted(paths.items())
    ]
    nodes_df = constant_rows(
        spark,
        "node int, parent int, weight bigint",
        [(n, parent, n) for n, parent in parents.items()],
    )
    assert (
        collect_sorted_tuples(
            roll_up(nodes_df, ["weight"]), "node root depth is_broken weight"
        )
        == expected
    )


def test_reconcile_totals_reports_mismatches_and_groups_missing_on_either_side(spark):
    left_df = constant_rows(
        spark, "key string, a int", [("same", 1), ("same", 2), ("off", 5), ("left", 1)]
    )
    right_df = constant_rows(
        spark, "key string, b int", [("same", 3), ("off", 3), ("right", 1)]
    )
    assert collect_sorted_tuples(
        checks.reconcile_totals(left_df, right_df, {"a": "b"}, "key"), "key"
    ) == [("left",), ("off",), ("right",)]
    assert collect_sorted_tuples(
        checks.reconcile_totals(left_df, right_df, {"a": "b"}, "key", tolerance="1"),
        "key",
    ) == [("off",)]


def test_find_continuity_breaks_flags_opening_that_differs_from_prior_closing(spark):
    df = constant_rows(
        spark,
        "key int, month date, opening int, closing int",
        [
            (1, JANUARY, 0, 5),
            (1, FEBRUARY, 5, 6),
            (1, MARCH, 7, 7),
        ],
    )
    assert collect_sorted_tuples(
        checks.find_continuity_breaks(df, "key", {"opening": "closing"}), "month"
    ) == [(MARCH,)]


def test_checksum_ignores_row_order_but_not_duplicates_or_null_position(spark):
    def compute_checksum(*rows):
        return checks.checksum(constant_rows(spark, "a string, b string", rows)).first()

    row_a, row_b = ("x", None), (None, "x")
    assert compute_checksum(row_a, row_b) == compute_checksum(row_b, row_a)
    assert (
        len(
            {
                compute_checksum(row_a, row_b),
                compute_checksum(row_a, row_a),
                compute_checksum(row_b, row_b),
            }
        )
        == 3
    )


def test_compare_rows_counts_duplicates_and_matches_nulls(spark):
    left_df = constant_rows(spark, "n int", [(1,), (1,), (1,), (None,)])
    right_df = constant_rows(spark, "n int", [(1,), (2,), (None,)])
    assert tuple(checks.compare_rows(left_df, right_df).first()) == (4, 3)


@pytest.mark.parametrize(
    ("statuses", "verdict"),
    [(["PASS", "WARN"], "PASS"), (["PASS", "FAIL"], "FAIL"), ([], "PASS")],
)
def test_overall_verdict_fails_only_when_a_check_fails(spark, statuses, verdict):
    results_df = constant_rows(
        spark, "status string", [[status] for status in statuses]
    )
    assert checks.overall_verdict(results_df).first().verdict == verdict


@pytest.mark.parametrize(
    "broadcast_bytes", [0, 1000], ids=["orphans shuffled", "orphans broadcast"]
)
def test_find_failures_returns_failing_rows_per_expectation(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(
        "tallyhouse.operators.expectations.BROADCAST_BYTES", broadcast_bytes
    )
    df = constant_rows(
        spark,
        "id int, colour string, owner int",
        [(1, "red", 7), (1, "red", 7), (2, None, None), (3, "mauve", 8)],
    )
    expectations = [
        unique("id"),
        *not_null("colour"),
        accepted_values("colour", ["red"]),
        relationship("owner", "owners", "owner_id"),
        rule("owner is odd", "owner % 2 = 1"),
    ]
    failures_df = find_failures(
        df, "id", expectations, {"owners": constant_rows(spark, "owner_id int", [(7,)])}
    )
    assert collect_sorted_tuples(failures_df, "test subject failing_rows evidence") == [
        ("accepted_values", "colour", 1, '{"id":3,"colour":"mauve","owner":8}'),
        ("not_null", "colour", 1, '{"id":2}'),
        ("relationship", "owner", 1, '{"id":3,"owner":8}'),
        ("rule", "owner is odd", 1, '{"id":2}'),
        ("rule", "owner is odd", 1, '{"id":3,"colour":"mauve","owner":8}'),
        ("unique", "id", 1, '{"id":1,"row_count":2}'),
    ]

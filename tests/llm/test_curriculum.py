import math
import random

import pytest
from pyspark.errors import SparkRuntimeException

from tallyhouse.llm.curriculum import (
    mix_documents,
    plan_curriculum,
    assign_schedules_round_robin,
)
from tests.llm.support import EDGE_CASE_ROWS, frame, sort_nulls_first, split_words
from tests.support import collect_dicts, collect_sorted_tuples

SCHEDULE_SCHEMA = "source string, weights array<double>"


def make_ten_word_documents(spark, **counts_by_source):
    sources = [
        source for source, count in counts_by_source.items() for _ in range(count)
    ]
    return frame(
        spark, [(doc_id, "word " * 10, source) for doc_id, source in enumerate(sources)]
    )


def test_assigns_schedules_round_robin_in_code_point_order_with_nulls_last(spark):
    docs = frame(spark, [(0, "", source) for source in ("b", None, "é", "Z", "a", "b")])
    assert dict(
        collect_sorted_tuples(
            assign_schedules_round_robin(docs, [[3], [1], [2]]), "source weights"
        )
    ) == {
        "Z": [3],
        "a": [1],
        "b": [2],
        "é": [3],
        None: [1],
    }


def test_redistributes_excess_budget_from_exhausted_sources(spark):
    # Of the 3000-word budget, a is allocated 1500 but capped at 200. Then b is allocated 1867 but capped at 1200.
    # The remainder goes to c.
    docs = make_ten_word_documents(spark, a=10, b=60, c=125, unscheduled=5)
    schedules = frame(
        spark,
        [("a", [3]), ("b", [4, 0]), ("c", [0, 2, 0]), ("absent", [9])],
        SCHEDULE_SCHEMA,
    )
    plan = plan_curriculum(docs, schedules, budget_ratio=1.5, max_epochs=2)
    sampled_words = plan.selectExpr(
        "source", "round(target, 6) AS target", "if(draws > 0, size, 0) AS words"
    )
    assert collect_sorted_tuples(
        sampled_words.groupBy("source", "target").sum("words"),
        "source target sum(words)",
    ) == [
        ("a", 200, 200),
        ("b", 1200, 1200),
        ("c", 1600, 1600),
        ("unscheduled", 0, 0),
    ]


def test_positions_follow_inverse_cdf_of_schedule_and_determine_output_order(spark):
    docs = make_ten_word_documents(spark, rising=400, flat=400, early=400)
    schedules = frame(
        spark,
        [("rising", [0, 2]), ("flat", [1]), ("early", [4, 0, 0])],
        SCHEDULE_SCHEMA,
    )
    plan = plan_curriculum(docs, schedules)
    draws = collect_dicts(plan)
    inverse_cdfs = {
        "rising": math.sqrt,
        "flat": float,
        "early": lambda quantile: (1 - math.sqrt(1 - quantile)) / 2,
    }
    for source, inverse_cdf in inverse_cdfs.items():
        positions = [draw["position"] for draw in draws if draw["source"] == source]
        assert positions == pytest.approx(
            [inverse_cdf((i + 0.5) / 400) for i in range(400)]
        )
    assert [draw["position"] for draw in draws] == sorted(
        draw["position"] for draw in draws
    )
    assert [row["doc_id"] for row in collect_dicts(mix_documents(docs, plan))] == [
        draw["doc_id"] for draw in draws
    ]
    assert collect_dicts(plan_curriculum(docs.repartition(5), schedules)) == draws


def test_samples_each_source_in_hash_order_until_target_is_reached(spark):
    rng = random.Random(2)
    docs = frame(
        spark,
        [
            (doc_id, "w " * rng.randint(0, 60), rng.choice("aab"))
            for doc_id in range(150)
        ],
    )
    draws = collect_dicts(
        plan_curriculum(
            docs,
            frame(spark, [("a", [1]), ("b", [1])], SCHEDULE_SCHEMA),
            max_epochs=2,
            seed=9,
        )
    )
    expected = []
    for source, remaining_words in {(draw["source"], draw["target"]) for draw in draws}:
        shuffled_docs = collect_sorted_tuples(
            docs.filter(f"source = '{source}'").selectExpr(
                "*", "xxhash64(9, doc_id) lot"
            ),
            "lot doc_id text",
        )
        for epoch in (0, 1):
            for _, doc_id, text in shuffled_docs:
                expected += [(doc_id, epoch)] * (
                    0 < len(split_words(text)) / 2 < remaining_words
                )
                remaining_words -= len(split_words(text))
    assert sorted(
        (draw["doc_id"], draw["epoch"]) for draw in draws if draw["draws"]
    ) == sorted(expected)
    assert {draw["draws"] for draw in draws} == {0, 1, 2}


def test_samples_each_non_blank_edge_case_row_twice(odd_docs):
    plan = plan_curriculum(
        odd_docs,
        assign_schedules_round_robin(odd_docs, [[1, 2]]),
        budget_ratio=5,
        max_epochs=2,
    )
    doc_sizes = [
        (doc_id, source, len(split_words(text)))
        for doc_id, text, source in EDGE_CASE_ROWS
    ]
    expected = [
        (*row, epoch) for row in doc_sizes for epoch in ((0, 1) if row[2] else (None,))
    ]
    assert collect_sorted_tuples(plan, "doc_id source size epoch") == sort_nulls_first(
        expected
    )
    mixed_df = mix_documents(odd_docs, plan)
    assert mixed_df.dtypes == odd_docs.dtypes
    assert collect_sorted_tuples(mixed_df, "doc_id text source") == sort_nulls_first(
        2 * [row for row in EDGE_CASE_ROWS if split_words(row[1])]
    )


def test_rejects_negative_weight(spark):
    with pytest.raises(SparkRuntimeException, match="none below zero"):
        plan_curriculum(
            make_ten_word_documents(spark, a=1),
            frame(spark, [("a", [1, -1])], SCHEDULE_SCHEMA),
        )


def test_empty_input_returns_no_rows(no_docs):
    assert mix_documents(
        no_docs, plan_curriculum(no_docs, assign_schedules_round_robin(no_docs, [[1]]))
    ).isEmpty()

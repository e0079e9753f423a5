import random
from itertools import combinations

import pytest

from tallyhouse.llm.components import connected_components
from tallyhouse.llm.gray_index import (
    build_index,
    find_pairs_within_distance,
    with_gray_rank,
)
from tallyhouse.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    fingerprint,
)
from tallyhouse.session import default_settings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    distance,
    frame,
    sort_nulls_first,
    reference_simhash,
    generate_text,
    to_signed_int64,
    reference_connected_components,
)
from tests.support import collect_dicts, collect_sorted_tuples


def make_clustered_fingerprints(seed: int) -> list[int]:
    """Generate random chains of fingerprints a few bits apart, plus a dense cluster in the low-order bits."""
    rng = random.Random(seed)
    fingerprints = {0, -1, *range(1000, 1100)}
    for _ in range(120):
        bits = rng.getrandbits(64)
        for _ in range(rng.randint(1, 8)):
            fingerprints.add(to_signed_int64(bits))
            bits ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
    return sorted(fingerprints)


@pytest.mark.parametrize(
    "text",
    [*(text for _, text, _ in EDGE_CASE_ROWS[:-1]), "One", "ÄB cD", "a b a b a"],
    ids=range(16),
)
def test_fingerprint_matches_reference_simhash(text):
    assert fingerprint(text or "") == reference_simhash(text)


def test_adjacent_gray_ranks_differ_by_one_bit(spark):
    ranked_df = with_gray_rank(
        frame(
            spark, [(to_signed_int64(value << 59),) for value in range(32)], "bits long"
        ),
        "bits",
    )
    ordered_bits = [
        bits for _, bits in collect_sorted_tuples(ranked_df, "gray_rank bits")
    ]
    assert ordered_bits[0] == 0 and set(
        map(distance, ordered_bits, ordered_bits[1:])
    ) == {1}


def test_index_node_stores_exactly_the_common_bits_of_its_children(spark):
    fingerprints_df = frame(
        spark,
        [(value,) for value in make_clustered_fingerprints(1)],
        "fingerprint long",
    )
    for node in (
        node
        for level in build_index(fingerprints_df, 1)
        for node in collect_dicts(level)
    ):
        common_mask = -1
        for child in node["children"]:
            common_mask &= child["mask"] & ~(
                child["pattern"] ^ node["children"][0]["pattern"]
            )
        assert (
            node["mask"] == common_mask
            and not (node["pattern"] ^ node["children"][0]["pattern"]) & common_mask
        )


@pytest.mark.parametrize(
    ("max_distance", "fan_out"), [(0, 32), (2, 6), (3, 32), (6, 32)]
)
def test_index_finds_all_pairs_within_hamming_distance(spark, max_distance, fan_out):
    fingerprints = make_clustered_fingerprints(max_distance)
    pairs_df = find_pairs_within_distance(
        frame(spark, [(value,) for value in fingerprints], "fingerprint long"),
        max_distance,
        fan_out,
    )
    assert collect_sorted_tuples(pairs_df, "left right") == [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    ]


def test_connected_components_merges_chains_and_stars_across_partitions(spark):
    node_ids = random.Random(1).sample(range(-5000, 5000), 900)
    edges = [
        *zip(node_ids[:60], node_ids[1:61]),
        *((node_ids[100], node) for node in node_ids[101:600]),
    ]
    edges += zip(node_ids[600::2], node_ids[601::2])
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = collect_sorted_tuples(
            connected_components(frame(spark, edges, "left long, right long")),
            "node component",
        )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert [node for node, _ in actual] == sorted(expected)
    assert all(expected[node] == expected[component] for node, component in actual)
    assert len({component for _, component in actual}) == len(set(expected.values()))


def test_near_duplicate_groups_match_brute_force(spark):
    rng, texts = random.Random(2), []
    for _ in range(25):
        words = generate_text(rng, 400).split()
        for _ in range(rng.randint(1, 12)):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "changed"
    texts += [texts[5].upper()] * 300
    fingerprints = list(map(fingerprint, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    actual = collect_sorted_tuples(
        find_near_duplicates(frame(spark, enumerate(texts))), "doc_id component_id kept"
    )
    assert actual == [
        (node, min_id, node == min_id)
        for node, min_id in reference_connected_components(
            range(len(texts)), edges
        ).items()
    ]


def test_keeps_one_complete_row_per_edge_case_group(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert collect_sorted_tuples(
        deduplicated_df, "doc_id text source"
    ) == sort_nulls_first(EDGE_CASE_ROWS[i] for i in (0, 3, 6, 7, 9, 11, 12))


def test_empty_input_returns_no_rows(no_docs):
    assert drop_near_duplicates(no_docs).isEmpty()

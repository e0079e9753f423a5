"""Find near-duplicate embeddings with Euclidean p-stable locality-sensitive hashing (LSH) and exact cosine checks.

For unit vectors, cosine similarity and Euclidean distance are equivalent. Each hash table projects the normalised
vectors onto a few Gaussian directions and quantises the results. Vectors that match on every projection share a bucket
and are compared. Only a compact sketch of each vector is shuffled to every table; the full vector is sent only to the
buckets where its sketch indicates a possible match.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache, partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.functions.sql import literal
from tallyhouse.llm.components import find_local_roots, with_component_min
from tallyhouse.llm.vector_sketch import may_reach_cosine_threshold, sketch
from tallyhouse.llm.workers import prepare_workers
from tallyhouse.operators.frames import assign, spread, stack, aggregate_by
from tallyhouse.operators.joins import salted_lookup
from tallyhouse.session import get_parallelism
from tallyhouse.sources.scratch import materialise

# Buckets are compared in blocks of about this many vectors, which bounds the memory and time of each comparison.
BLOCK_ROWS = 1024

_MIN_PROJECTIONS = 8
_MAX_PROJECTIONS = 96

# Shuffling a vector to one more hash table costs about as much as this many sketch comparisons.
_COMPARISONS_PER_ENTRY = 512

# LSH parameters are tuned on the pairs in a sample of at most this many vectors, then applied to all vectors.
TUNING_SAMPLE_SIZE = 512

_BUCKET_KEY = "hash_table, bucket"
_TILE_KEY = ["hash_table", "bucket", "dimensions", "low_block", "high_block"]

_IS_VALID_EMBEDDING = """coalesce(exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf')), false)"""


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that two points collide on one quantised Gaussian projection (Datar et al., 2004)."""
    if distance == 0:
        return 1.0
    ratio = width / distance
    return (
        math.erf(ratio / math.sqrt(2))
        + math.sqrt(2 / math.pi) * math.expm1(-ratio * ratio / 2) / ratio
    )


class Hashing(NamedTuple):
    """LSH parameters: ``tables`` hash tables, each with ``projections`` projections quantised in steps of ``width``."""

    tables: int
    projections: int
    width: float = 2.0
    seed: int = 0

    @classmethod
    def tuned(
        cls,
        num_vectors: int,
        threshold: float,
        recall: float,
        background: Mapping[float, float] | None = None,
    ) -> "Hashing":
        """Return the lowest-cost parameters for ``num_vectors`` vectors that achieve ``recall`` at ``threshold``.

        ``background`` maps each cosine to the fraction of all pairs that are unrelated and have that cosine. By
        default, every pair is assumed to have cosine 0.
        """

        def fit_to_recall(projections: int) -> Hashing:
            table_recall = cls(1, projections).collisions({threshold: 1})
            return cls(
                (
                    math.ceil(math.log1p(-recall) / math.log1p(-table_recall))
                    if table_recall < 1
                    else 1
                ),
                projections,
            )

        def estimate_cost(hashing: Hashing) -> float:
            return (
                hashing.tables * _COMPARISONS_PER_ENTRY
                + num_vectors * hashing.collisions(background or {0: 1})
            )

        return min(
            map(fit_to_recall, range(_MIN_PROJECTIONS, _MAX_PROJECTIONS + 1)),
            key=estimate_cost,
        )

    def collisions(self, cosine_pmf: Mapping[float, float]) -> float:
        """Return the expected number of tables in which a pair collides, given the probability of each cosine."""
        probs = (
            collision_probability(math.sqrt(2 - 2 * cosine), self.width)
            for cosine in cosine_pmf
        )
        return self.tables * sum(
            weight * prob**self.projections
            for weight, prob in zip(cosine_pmf.values(), probs)
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's bucket in each table, as a 32-bit hash of its quantised projections."""
        directions, offsets, multipliers = _generate_hash_params(
            self, unit_vectors.shape[1]
        )
        cells = np.floor(
            (_quantize(unit_vectors) @ directions + offsets) / self.width
        ).astype(np.int64)
        return (
            cells.reshape(-1, self.tables, self.projections) @ multipliers >> 32
        ).astype(np.int32)


def _quantize(values: np.ndarray) -> np.ndarray:
    """Round to multiples of 2^-20 so dot products are exact and a vector gets the same buckets in any batch or task."""
    return np.rint(values * 2**20) / 2**20


@lru_cache(maxsize=4)
def _generate_hash_params(
    hashing: Hashing, dimensions: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(hashing.seed)
    total_projections = hashing.tables * hashing.projections
    return (
        _quantize(rng.standard_normal((dimensions, total_projections))),
        rng.uniform(0, hashing.width, total_projections),
        rng.integers(2**63, size=hashing.projections),
    )


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _l2_normalize(embeddings: pa.Array) -> np.ndarray:
    vectors = _to_matrix(embeddings).astype(np.float64)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def estimate_background_similarity(
    sample: pa.Array, threshold: float
) -> dict[float, float]:
    """Return the fraction of sample pairs at each cosine below ``threshold``, with cosines rounded to two decimals.

    Text embeddings often share a common direction, so unrelated ones collide far more often than random vectors do.
    """
    lengths = sample.value_lengths().to_numpy()
    pair_counts = Counter()
    for length in np.unique(lengths):
        unit_vectors = _l2_normalize(sample.filter(lengths == length))
        cosines = (unit_vectors @ unit_vectors.T)[np.triu_indices(len(unit_vectors), 1)]
        pair_counts.update(cosines[cosines < threshold].round(2).tolist())
    return {
        cosine: count / math.comb(len(sample), 2)
        for cosine, count in sorted(pair_counts.items())
    }


def _tune_lsh(
    vectors: DataFrame, threshold: float, recall: float, sample_size: int
) -> Hashing:
    sample = (
        vectors.orderBy("content")
        .limit(sample_size)
        .select("embedding")
        .toArrow()["embedding"]
        .combine_chunks()
    )
    return Hashing.tuned(
        vectors.count(),
        threshold,
        recall,
        estimate_background_similarity(sample, threshold),
    )


def _hash_vectors(
    hashing: Hashing, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in (
        batch.slice(start, BLOCK_ROWS)
        for batch in batches
        for start in range(0, len(batch), BLOCK_ROWS)
    ):
        lengths = block["dimensions"].to_numpy()
        for length in np.unique(lengths):
            rows = block.filter(lengths == length)
            unit_vectors = _l2_normalize(rows["embedding"])
            hashed = rows.append_column(
                "buckets",
                pa.array(list(hashing.buckets(unit_vectors)), pa.list_(pa.int32())),
            )
            yield hashed.append_column(
                "sketch",
                pa.array([row.tobytes() for row in sketch(unit_vectors)], pa.binary()),
            )


def _find_oversized_bucket_entries(hashed: DataFrame, block_rows: int) -> DataFrame:
    """Return the entries of buckets larger than one block, with the bucket's ``size`` and a member as its ``pivot``."""
    entries = hashed.selectExpr("node", "posexplode(buckets) AS (hash_table, bucket)")
    bucket_sizes = aggregate_by(
        entries,
        _BUCKET_KEY,
        "count(*) AS size",
        "min_by(node, xxhash64(node)) AS pivot",
    )
    return salted_lookup(
        entries,
        bucket_sizes.filter(f"size > {block_rows}"),
        _BUCKET_KEY,
        "node",
        "inner",
    )


def _find_cliques(
    hashed: DataFrame, oversized_entries: DataFrame, threshold: float
) -> DataFrame:
    """Return the vectors within half the threshold angle of their largest bucket's pivot, with its id as ``clique``.

    By the triangle inequality, any two members of a clique meet the threshold, so a large cluster of near-duplicates
    needs no pairwise comparison.
    """
    assigned = aggregate_by(
        oversized_entries, "node", "max(struct(size, pivot)).pivot AS clique"
    ).join(hashed, "node")
    with_pivot = salted_lookup(
        assigned,
        hashed.selectExpr("node AS clique", "embedding AS centre"),
        "clique",
        "node",
    )
    operands = {
        "shared": "embedding, centre",
        "own": "embedding, embedding",
        "other": "centre, centre",
    }
    dot_template = "aggregate(zip_with({}, (x, y) -> double(x) * y), 0D, (total, product) -> total + product)"
    dot_products = assign(
        with_pivot,
        **{name: dot_template.format(columns) for name, columns in operands.items()},
    )
    is_numerically_safe = "least(own, other) > 1e-100 AND greatest(own, other) < 1e100"
    is_close = f"shared >= {literal(math.sqrt((1 + threshold) / 2) + 1e-9)} * sqrt(own * other)"
    return dot_products.filter(f"{is_numerically_safe} AND {is_close}").select(
        "node", "copies", "clique"
    )


def _split_buckets_into_blocks(
    oversized_entries: DataFrame, cliques: DataFrame, block_rows: int
) -> DataFrame:
    """Assign each vector in an oversized bucket to a block of that bucket.

    Returns each vector's clique and, per hash table, its ``block`` and the ``first`` and ``last`` blocks to compare it
    with. The bucket's largest clique fills the leading blocks, which need not be compared with each other.
    """
    members = oversized_entries.join(cliques, "node", "left")
    clique_sizes = aggregate_by(
        members, f"{_BUCKET_KEY}, clique", "count(clique) AS insiders"
    )
    largest_cliques = aggregate_by(
        clique_sizes, _BUCKET_KEY, "max(struct(insiders, clique)) AS main"
    )
    with_blocks = salted_lookup(
        members, largest_cliques, _BUCKET_KEY, "node"
    ).selectExpr(
        "node",
        "clique",
        "hash_table",
        f"int(ceil(main.insiders / {block_rows})) AS inner_blocks",
        f"int(ceil((size - main.insiders) / {block_rows})) AS outer_blocks",
        "if(clique = main.clique, inner_blocks, 0) AS first",
        "inner_blocks + outer_blocks - 1 AS last",
        "if(first > 0, pmod(hash(node), inner_blocks), inner_blocks + pmod(hash(node), outer_blocks)) AS block",
    )
    splits_by_table = (
        "map_from_entries(collect_list(struct(hash_table, struct(block, first, last))))"
    )
    return aggregate_by(with_blocks, "node, clique", f"{splits_by_table} AS splits")


def _into_tiles(entries: DataFrame, *carried: str) -> DataFrame:
    """Replicate bucket entries to their tiles and partition by tile. A tile compares two blocks, or one with itself."""
    default_split = "struct(0 AS block, 0 AS first, 0 AS last)"
    with_split = assign(
        entries, split=f"coalesce(try_element_at(splits, hash_table), {default_split})"
    )
    other_block_expr = "explode(if(split.first <= split.last, sequence(split.first, split.last), NULL))"
    tiles = with_split.selectExpr("*", f"{other_block_expr} AS other_block").selectExpr(
        "hash_table",
        "bucket",
        "dimensions",
        "least(split.block, other_block) AS low_block",
        "greatest(split.block, other_block) AS high_block",
        "split.block",
        "node",
        "coalesce(clique, ~node) AS clique",
        *carried,
    )
    return tiles.repartition(
        get_parallelism(entries.sparkSession), *_TILE_KEY
    ).sortWithinPartitions(*_TILE_KEY, "block")


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup batches that are sorted by tile into one batch per tile."""

    def iter_runs() -> Iterator[tuple[bytes, pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = np.column_stack([batch[name].to_numpy() for name in _TILE_KEY])
            boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, end in pairwise([0, *boundaries, len(batch)]):
                yield keys[start].tobytes(), batch.slice(start, end - start)

    for _, tile_runs in groupby(iter_runs(), lambda run: run[0]):
        first, *rest = (rows for _, rows in tile_runs)
        yield pa.concat_batches([first, *rest]) if rest else first


def _get_candidate_pairs(
    tile: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks and a mask selecting each pair once, except same-clique pairs."""
    blocks = tile["block"].to_numpy()
    cliques = tile["clique"].to_numpy()
    low, high = (
        np.flatnonzero(blocks == tile[side][0].as_py())
        for side in ("low_block", "high_block")
    )
    return low, high, (low[:, None] < high) & (cliques[low, None] != cliques[high])


def _prefilter_tiles(
    threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the entries whose sketch indicates a possible match within their tile."""
    for tile in _rebatch_by_tile(batches):
        if len(tile) > 1:
            low, high, is_candidate = _get_candidate_pairs(tile)
            sketches = np.frombuffer(
                b"".join(tile["sketch"].to_numpy(zero_copy_only=False)), np.uint8
            )
            may_match = is_candidate & may_reach_cosine_threshold(
                sketches.reshape(len(tile), -1), low, high, threshold
            )
            if may_match.any():
                rows = np.union1d(
                    low[may_match.any(axis=1)], high[may_match.any(axis=0)]
                )
                yield tile.select(["node", "hash_table", "bucket"]).take(rows)


def _find_similar_pairs(
    tile: pa.RecordBatch, hashing: Hashing, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's row pairs that meet the threshold, excluding those counted in a clique or an earlier table."""
    unit_vectors = _l2_normalize(tile["embedding"])
    low, high, is_candidate = _get_candidate_pairs(tile)
    low_idx, high_idx = np.nonzero(
        is_candidate & (unit_vectors[low] @ unit_vectors[high].T >= threshold)
    )
    left, right = low[low_idx], high[high_idx]
    # Rehashing the matched rows is cheaper than shuffling every vector's buckets to every table.
    is_matched = np.bincount(np.concatenate([left, right]), minlength=len(tile)) > 0
    matched_idx = is_matched.cumsum() - 1
    for buckets in hashing.buckets(unit_vectors[is_matched]).T[
        : tile["hash_table"][0].as_py()
    ]:
        if not len(left):
            break
        is_new = buckets[matched_idx[left]] != buckets[matched_idx[right]]
        left, right = left[is_new], right[is_new]
    return left, right


def _compare_tiles(
    hashing: Hashing, threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each vector with matches in a tile, yield its edge count and the root of its component within that tile."""
    for tile in _rebatch_by_tile(batches):
        left, right = (
            _find_similar_pairs(tile, hashing, threshold) if len(tile) > 1 else ((), ())
        )
        if len(left):
            nodes = tile["node"].to_numpy()
            copies = tile["copies"].to_numpy()
            size = len(tile)
            degrees = (
                np.bincount(left, copies[right], size)
                + np.bincount(right, copies[left], size)
            ).astype(np.int64)
            edges = pa.record_batch(
                {
                    "node": nodes,
                    "root": nodes[find_local_roots(left, right, size)],
                    "links": degrees,
                }
            )
            yield edges.filter(degrees > 0)


def _find_similarity_edges(
    hashed: DataFrame, hashing: Hashing, threshold: float, block_rows: int
) -> DataFrame:
    """Return ``node``, a connected ``root`` and a partial edge count ``links``. Each edge counts once per endpoint."""
    oversized_entries = materialise(
        _find_oversized_bucket_entries(hashed, block_rows), "crowded"
    )
    cliques = materialise(
        _find_cliques(hashed, oversized_entries, threshold), "cliques"
    )
    splits = materialise(
        _split_buckets_into_blocks(oversized_entries, cliques, block_rows), "splits"
    )
    entries = hashed.join(splits, "node", "left").selectExpr(
        "*", f"posexplode(buckets) AS ({_BUCKET_KEY})"
    )
    prefiltered = _into_tiles(entries, "sketch").mapInArrow(
        partial(_prefilter_tiles, threshold), "node long, hash_table int, bucket int"
    )
    node_buckets = aggregate_by(
        prefiltered, "node", f"collect_set(struct({_BUCKET_KEY})) AS places"
    ).join(splits, "node", "left")
    candidates = hashed.join(node_buckets, "node").selectExpr("*", "inline(places)")
    tile_edges = _into_tiles(candidates, "copies", "embedding").mapInArrow(
        partial(_compare_tiles, hashing, threshold), "node long, root long, links long"
    )
    clique_members = salted_lookup(
        cliques,
        aggregate_by(cliques, "clique", "sum(copies) AS members"),
        "clique",
        "node",
    )
    return stack(
        tile_edges,
        clique_members.selectExpr(
            "node", "clique AS root", "members - copies AS links"
        ),
    )


def find_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    hashing: Hashing | None = None,
    block_rows: int = BLOCK_ROWS,
    tuning_sample_size: int = TUNING_SAMPLE_SIZE,
) -> DataFrame:
    """Match vectors whose cosine similarity is at least ``threshold`` and group them into connected components.

    Cosines are computed in double precision, and no match is below the threshold. Unless ``hashing`` is given, a pair
    exactly at the threshold is found with probability ``recall`` at any input size, and closer pairs with higher
    probability. Identical vectors are hashed once, and a dense cluster is connected through its pivot. The rest of an
    oversized bucket is split into tiles across tasks and compared exhaustively. Pairs are counted within each tile and
    never materialised as rows. The LSH parameters, which affect cost but not recall, are tuned on
    ``tuning_sample_size`` distinct vectors sampled by hash.

    Returns one row per input row: ``vec_id``, ``n_links`` (number of other rows matched directly), ``component_id``
    (the smallest id in the component) and ``kept`` (whether the two ids are equal). An ``embedding`` that is null,
    empty or all zeros, or contains a null or non-finite value, matches nothing. Vectors of different lengths never
    match. Rows with null or duplicate ids count as separate vectors. Extra columns are ignored, and empty input returns
    no rows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "The threshold must be above 0 and at most 1, and the recall between 0 and 1"
        )
    spark = embeddings.sparkSession
    prepare_workers(spark)
    valid = embeddings.select("vec_id", "embedding").filter(_IS_VALID_EMBEDDING)
    keyed = valid.selectExpr(
        "*", "struct(xxhash64(embedding), xxhash64(1, embedding)) AS content"
    )
    distinct = aggregate_by(
        keyed, "content, embedding", "count(*) AS copies", "min(vec_id) AS first_id"
    )
    vectors = materialise(
        distinct.selectExpr(
            "*",
            "size(embedding) AS dimensions",
            "monotonically_increasing_id() AS node",
        ),
        "vectors",
    )
    hashing = hashing or _tune_lsh(vectors, threshold, recall, tuning_sample_size)

    partitioned = spread(
        vectors.select("node", "copies", "dimensions", "embedding"), "node"
    )
    schema = ", ".join(
        [*map(" ".join, partitioned.dtypes), "buckets array<int>", "sketch binary"]
    )
    hashed = materialise(
        partitioned.mapInArrow(partial(_hash_vectors, hashing), schema), "buckets"
    )
    edges = materialise(
        _find_similarity_edges(hashed, hashing, threshold, block_rows), "links"
    )

    root_edges = edges.filter("node != root").selectExpr(
        "node AS left", "root AS right"
    )
    components = with_component_min(vectors.drop("embedding"), root_edges, "first_id")
    results = components.join(
        aggregate_by(edges, "node", "sum(links) AS links"), "node", "left"
    ).selectExpr(
        "content",
        "coalesce(links, 0) + copies - 1 AS n_links",
        "smallest AS component_id",
    )
    invalid = embeddings.filter(f"NOT {_IS_VALID_EMBEDDING}").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    rows = stack(
        salted_lookup(keyed.drop("embedding"), results, "content", "vec_id").drop(
            "content"
        ),
        invalid,
    )
    return rows.selectExpr(
        "vec_id", "n_links", "component_id", "vec_id <=> component_id AS kept"
    )

"""Near-duplicate detection for embeddings, using a product-quantised inverted file (IVF-PQ).

Identical vectors are deduplicated first. Each distinct vector is assigned to one inverted list and
probes nearby lists. Table lookups on the members' PQ codes select candidate pairs, which are
verified by exact cosine similarity. Tasks return edge counts and a spanning forest, not the pairs.

A list's core is the set of vectors within half the threshold angle of its direction. Any two core
vectors match, so they are counted without being compared. A large cluster of near-duplicates
therefore takes linear time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwood.functions.expressions import hash_to_uniform
from foldwood.llm.columns import left_join_lookup
from foldwood.llm.components import EDGE_SCHEMA, UnionFind, with_component_min
from foldwood.llm.product_quantiser import (
    MATMUL_BATCH_ROWS,
    ProductQuantiser,
    fit_quantiser,
    padded_width,
)
from foldwood.llm.texts import sizes_to_offsets, limit_arrow_batches, to_list_array
from foldwood.llm.tiles import block_nested_loop_join
from foldwood.llm.vectors import is_finite, to_padded_matrix
from foldwood.operators.batches import group_row_indices
from foldwood.runtime import checkpoint, create_local_dataframe

SAMPLE_ROWS_PER_LIST = 32
MIN_SAMPLE_ROWS = 6_000
TILE_VALUES = 3_000_000
PAIRS_PER_STEP = 250_000
QUERY_BATCH_SIZE = 512
# Allows for single-precision rounding error in the index.
ROUNDING_TOLERANCE = 1e-4

_SEARCH_RESULT_SCHEMA = f"{EDGE_SCHEMA}, n_links bigint"


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    sample_rows: int = 100_000,
    key_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``key_col``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Rows match if their double-precision cosine similarity is at least ``threshold``; there are no
    false positives. Probing is calibrated to achieve ``recall`` for pairs exactly at the threshold,
    and recall is higher for closer pairs. The quantiser is fitted on at most ``sample_rows``
    vectors, 32 per list, so increase it for very large tables. Every row is indexed.

    ``n_links`` counts the other rows matched directly, including exact duplicates. ``component_id``
    is the smallest key in the connected component (null only if all its keys are null), and rows
    with that key are flagged as ``kept``. Vectors that are null, empty or zero, or contain a null,
    NaN or infinity, match nothing. Shorter vectors are treated as zero-padded.
    """
    spark = vectors.sparkSession
    limit_arrow_batches(spark)
    is_valid = is_finite(vector_col) & F.exists(vector_col, lambda x: x != 0)
    rows = vectors.select(
        F.col(key_col).alias("id"), F.when(is_valid, F.col(vector_col)).alias("vector")
    )
    by_vector = rows.filter(F.isnotnull("vector")).groupBy("vector")
    nodes = by_vector.agg(F.min("id").alias("least"), F.count("*").alias("copies"))
    nodes = checkpoint(nodes.withColumn("node", F.monotonically_increasing_id()))

    n_nodes, max_dim = nodes.agg(F.count("*"), F.max(F.size("vector"))).first()
    search_results = create_local_dataframe(spark, [], _SEARCH_RESULT_SCHEMA)
    if n_nodes:
        quantiser = _fit_quantiser_on_sample(
            nodes, n_nodes, max_dim, sample_rows, threshold, recall
        )
        search_results = checkpoint(
            _search_neighbours(nodes, n_nodes, quantiser, threshold)
        )

    edges = search_results.filter(F.isnotnull("parent")).select("node", "parent")
    counts = search_results.select("node", "n_links").union(
        nodes.select("node", F.col("copies") - 1)
    )
    counts = (
        counts.filter("n_links > 0")
        .groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
    )
    matched = with_component_min(nodes.join(counts, "node"), edges, "least")
    matched = checkpoint(matched.select("vector", "n_links", "smallest"))

    component_id = F.coalesce("smallest", "id")
    return left_join_lookup(rows, {"vector": F.col("vector")}, matched).select(
        F.col("id").alias(key_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.equal_null("id", component_id).alias("kept"),
    )


def _fit_quantiser_on_sample(
    nodes: DataFrame,
    n_nodes: int,
    max_dim: int,
    sample_rows: int,
    threshold: float,
    recall: float,
) -> ProductQuantiser:
    n_lists = max(min(math.isqrt(n_nodes), sample_rows // SAMPLE_ROWS_PER_LIST), 1)
    size = min(sample_rows, max(MIN_SAMPLE_ROWS, n_lists * SAMPLE_ROWS_PER_LIST))
    sample_key = hash_to_uniform(["vector"], seed=0)
    oversampled = nodes.select("vector").filter(
        sample_key < (size + 10 * math.sqrt(size) + 10) / n_nodes
    )
    sample = oversampled.orderBy(sample_key).limit(size).toArrow()
    unit_vectors = _Vectors(sample["vector"], padded_width(max_dim)).units
    return fit_quantiser(unit_vectors, n_lists, threshold, recall)


def _search_neighbours(
    nodes: DataFrame, n_nodes: int, quantiser: ProductQuantiser, threshold: float
) -> DataFrame:
    """Return ``_SEARCH_RESULT_SCHEMA`` rows with a spanning edge, a partial edge count, or both."""
    projected = nodes.select("node", "copies", "vector")
    index_ddl = (
        "home int, in_core boolean, lists array<int>, codes array<tinyint>, error float"
    )
    index_fn = partial(_index, quantiser, threshold)
    indexed = checkpoint(
        projected.mapInArrow(index_fn, f"{projected.schema.toDDL()}, {index_ddl}")
    )

    # Bucket the lists so that a vector is shuffled once per bucket, not once per probed list.
    tile_rows = max(TILE_VALUES // quantiser.width, 2)
    n_buckets = max(
        nodes.sparkSession.sparkContext.defaultParallelism, 4 * n_nodes // tile_rows
    )
    buckets = F.array_distinct(
        F.transform("lists", lambda list_id: list_id % n_buckets)
    )
    probes = indexed.drop("codes", "error").withColumn("bucket", F.explode(buckets))
    members = indexed.drop("lists").withColumn("bucket", F.col("home") % n_buckets)
    search_fn = partial(_search_block, quantiser, threshold)
    return block_nested_loop_join(
        probes, members, search_fn, _SEARCH_RESULT_SCHEMA, tile_rows
    ).union(_link_cores(indexed))


def _link_cores(indexed: DataFrame) -> DataFrame:
    core_nodes = indexed.filter("in_core").select("home", "node", "copies")
    cores = core_nodes.groupBy("home").agg(
        F.min("node").alias("first"), F.sum("copies").alias("size")
    )
    # Safe to broadcast: each list has at most one core, and the sample size bounds the list count.
    return core_nodes.join(F.broadcast(cores), "home").selectExpr(
        "node", "nullif(first, node) AS parent", "size - copies AS n_links"
    )


def _index(
    quantiser: ProductQuantiser, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    core_threshold = math.sqrt((1 + threshold) / 2) + ROUNDING_TOLERANCE
    for input_batch in batches:
        for start in range(0, input_batch.num_rows, MATMUL_BATCH_ROWS):
            batch = input_batch.slice(start, MATMUL_BATCH_ROWS)
            unit_vectors = _Vectors(batch["vector"], quantiser.width).units
            list_ids, probe_mask = quantiser.lists(unit_vectors)
            in_core = (unit_vectors * quantiser.directions[list_ids]).sum(
                axis=1
            ) >= core_threshold
            # Probe only from the lower-numbered of a pair's two lists, to avoid double counting.
            probe_mask &= (
                np.arange(probe_mask.shape[1]) >= (list_ids + in_core)[:, None]
            )
            codes, errors = quantiser.encode(unit_vectors, list_ids)
            index_columns = {
                "home": list_ids.astype(np.int32),
                "in_core": in_core,
                "lists": to_list_array(
                    np.nonzero(probe_mask)[1].astype(np.int32),
                    sizes_to_offsets(probe_mask.sum(1)),
                ),
                "codes": to_list_array(
                    codes.ravel().view(np.int8), sizes_to_offsets(list(map(len, codes)))
                ),
                "error": errors,
            }
            yield pa.record_batch(
                [*batch.columns, *index_columns.values()],
                [*batch.column_names, *index_columns],
            )


def _search_block(
    quantiser: ProductQuantiser, threshold: float, probes: pa.Table, members: pa.Table
) -> pa.Table:
    common_cols = ["node", "copies", "vector", "home"]
    combined = pa.concat_tables(
        [members.select(common_cols), probes.select(common_cols)]
    )
    nodes, copies, list_ids = (
        combined[name].to_numpy() for name in ("node", "copies", "home")
    )
    vectors = _Vectors(combined["vector"], quantiser.width)
    codes = to_padded_matrix(members["codes"], dtype=np.uint8)
    # By the triangle inequality, this bounds the squared distance to a true neighbour's PQ code.
    max_sq_distances = (
        math.sqrt(2 - 2 * threshold) + members["error"].to_numpy()
    ) ** 2 + ROUNDING_TOLERANCE
    # Within a list, lower node ids query higher ones. Core vectors don't probe their own list, so
    # they rank last and are queried by all the others.
    member_ranks = np.where(
        members["in_core"].to_numpy(), nodes.max() + 1, nodes[: len(members)]
    )
    probed_lists = pc.list_flatten(probes["lists"]).to_numpy()
    probe_idx = len(members) + pc.list_parent_indices(probes["lists"]).to_numpy()

    union_find = UnionFind(nodes)
    n_links = np.zeros(len(nodes), np.int64)
    for member_idx in (
        group_row_indices(list_ids[: len(members)]) if len(members) else ()
    ):
        list_id = list_ids[member_idx[0]]
        query_idx = probe_idx[probed_lists == list_id]
        batch_size = min(PAIRS_PER_STEP // len(member_idx) + 1, QUERY_BATCH_SIZE)
        for start in range(0, len(query_idx), batch_size):
            query_batch = query_idx[start : start + batch_size]
            sq_distances = quantiser.squared_distances(
                vectors.units[query_batch], list_id, codes[member_idx]
            )
            candidate_mask = sq_distances <= max_sq_distances[member_idx, None]
            candidate_mask &= (list_ids[query_batch] != list_id) | (
                nodes[query_batch] < member_ranks[member_idx, None]
            )
            left, right = vectors.close_pairs(
                member_idx, query_batch, candidate_mask, threshold
            )
            union_find.unite(left, right)
            np.add.at(n_links, left, copies[right])
            np.add.at(n_links, right, copies[left])

    counts = pa.table({"node": nodes[n_links > 0], "n_links": n_links[n_links > 0]})
    return pa.concat_tables([union_find.links(), counts], promote_options="default")


class _Vectors:
    """Holds float64 vectors for exact cosine similarity, and float32 unit vectors in ``units``."""

    def __init__(self, column: pa.Array | pa.ChunkedArray, width: int):
        values = to_padded_matrix(column, width)
        # Scaling by a power of two is exact, and prevents overflow or underflow when squaring.
        _, exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True))
        self._values = np.ldexp(values, -exponents)
        self._lengths = np.sqrt((self._values**2).sum(axis=1))
        self.units = (self._values / self._lengths[:, None]).astype(np.float32)

    def close_pairs(
        self,
        left: np.ndarray,
        right: np.ndarray,
        candidate_mask: np.ndarray,
        threshold: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate ``(left, right)`` pairs with cosine similarity >= ``threshold``."""
        rows = np.flatnonzero(candidate_mask.any(axis=1))
        columns = np.flatnonzero(candidate_mask.any(axis=0))
        left, right = left[rows], right[columns]
        dot_products = self._values[left] @ self._values[right].T
        cosines = dot_products / np.outer(self._lengths[left], self._lengths[right])
        row, column = np.nonzero(
            candidate_mask[np.ix_(rows, columns)] & (cosines >= threshold)
        )
        return left[row], right[column]

"""Approximate Euclidean nearest neighbour search using random rotation and one-bit quantization.

Each vector is centred and rotated, and the signs of its components are packed into a code. With two
correction scalars, popcounts give an unbiased estimate of its inner product with a query and an
error bound (Gao and Long, 2024). Only candidates that the bound cannot prune are reranked by exact
distance.

The index and the queries are hash-partitioned into blocks by id, so duplicate vectors do not cause
skew. Each task searches one index block with one query block and emits only its top matches.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastescope.functions.arrays import collect_in_order
from tastescope.llm.batches import lengths_to_offsets, flatten_to_numpy, to_list_array
from tastescope.operators.joins import LookupTable
from tastescope.operators.ranking import top_per_group
from tastescope.session import get_shuffle_partitions
from tastescope.sources.scratch import materialize

# Width of the error bound, in standard errors of the estimate.
CONFIDENCE = 2.5
QUERY_BITS = 4
BLOCK_COMPONENTS = 2 * 1024 * 1024
TILE_KEYS = ("dimension", "index_block", "query_block")

# Exclude a vector from the centroid if its log2 scale exceeds the median by more than this.
OUTLIER_LOG2_THRESHOLD = 4


@dataclass(frozen=True)
class VectorSpace:
    """The count, centroid and rotation seed for the indexed vectors of a given dimension."""

    n_vectors: int
    centre: np.ndarray
    seed: int

    def directions(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return centred, rotated unit vectors (padded to a multiple of 64) and their radii."""
        shape = (-(-len(self.centre) // 64) * 64, len(self.centre))
        rotation, _ = np.linalg.qr(
            np.random.default_rng(self.seed).standard_normal(shape)
        )
        rotated = (vectors - self.centre) @ rotation.T
        radii = np.linalg.norm(rotated, axis=1)
        return rotated / np.where(radii > 0, radii, 1)[:, None], radii


@dataclass(frozen=True)
class QuantizedIndex:
    """Rows of ``vec_id``, ``embedding``, ``dimension``, ``code``, ``radius`` and ``alignment``."""

    table: DataFrame
    spaces: dict[int, VectorSpace]


def build_index(vectors: DataFrame, seed: int = 0) -> QuantizedIndex:
    """Build a quantized index from the valid ``(vec_id, embedding)`` rows.

    A row is dropped if its id is null, or its vector is null, empty, zero or has a null or
    non-finite component. Rows are deduplicated by id, keeping the lexicographically smallest
    vector. Large-magnitude vectors are still indexed; a distance that overflows is infinite.
    """
    valid_vectors = materialize(_filter_valid_vectors(vectors))
    centroids = _compute_centroids(valid_vectors).collect()
    spaces = {
        dim: VectorSpace(n, np.array(centroid), seed) for dim, n, centroid in centroids
    }

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim in batch["dimension"].unique().to_pylist():
                yield _quantize_batch(
                    batch.filter(pc.equal(batch["dimension"], dim)), spaces[dim]
                )

    embedding_type = valid_vectors.schema["embedding"].dataType.simpleString()
    schema = (
        f"vec_id long, embedding {embedding_type}, dimension int, "
        "code array<long>, radius double, alignment double"
    )
    return QuantizedIndex(valid_vectors.mapInArrow(encode, schema), spaces)


def search(
    index: QuantizedIndex,
    queries: DataFrame,
    k: int = 10,
    confidence: float = CONFIDENCE,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest vectors found.

    Queries are ``(vec_id, embedding)`` rows, validated as in ``build_index``. A query's candidates
    are the vectors of the same dimension, excluding its own id; all are returned if there are fewer
    than ``k``. The score is the exact distance in double precision; ties go to the lower id.
    """
    spark, spaces = queries.sparkSession, index.spaces
    queries = materialize(
        _filter_valid_vectors(queries).filter(F.col("dimension").isin(list(spaces)))
    )
    n_queries = dict(queries.groupBy("dimension").count().collect())
    n_vectors = {dim: spaces[dim].n_vectors for dim in n_queries}
    n_query_blocks = _block_counts(n_queries, block_components, 1)
    n_index_blocks = _block_counts(
        n_vectors, block_components, spark.sparkContext.defaultParallelism
    )

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        n_blocks: Column,
        other_block_col: str,
        n_other_blocks: Column,
    ):
        bucketed = df.withColumn(
            block_col, F.pmod(F.xxhash64("vec_id"), n_blocks).cast("int")
        )
        replicated = bucketed.withColumn(
            other_block_col, F.explode(F.sequence(F.lit(0), n_other_blocks - 1))
        )
        return replicated.repartition(
            get_shuffle_partitions(spark), *TILE_KEYS
        ).groupBy(*TILE_KEYS)

    def search_tile(
        tile_key: tuple, index_block: pa.Table, query_block: pa.Table
    ) -> pa.Table:
        return _search_block(
            index_block, query_block, spaces[tile_key[0].as_py()], k, confidence
        )

    index_groups = group_by_tile(
        index.table, "index_block", n_index_blocks, "query_block", n_query_blocks
    )
    query_groups = group_by_tile(
        queries, "query_block", n_query_blocks, "index_block", n_index_blocks
    )
    matches = index_groups.cogroup(query_groups).applyInArrow(
        search_tile, "query_id long, vec_id long, score double"
    )
    nearest = top_per_group(matches, ["query_id"], ["score", "vec_id"], k)
    return nearest.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_non_zero = F.exists("embedding", lambda value: value != 0)
    valid_vectors = vectors.filter(
        F.col("vec_id").isNotNull() & is_finite & is_non_zero
    )
    by_id = valid_vectors.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    deduplicated = by_id.agg(F.min("embedding").alias("embedding"))
    return deduplicated.withColumn("dimension", F.size("embedding"))


def _compute_centroids(vectors: DataFrame) -> DataFrame:
    """Return the vector count and the mean of the non-outlier vectors for each ``dimension``.

    A single extreme vector could shift the centroid so far that all others would get the same code.
    """
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    scale = F.floor(F.log2(max_abs))
    median_scales = vectors.groupBy("dimension").agg(
        F.median(scale).alias("usual_scale")
    )
    flagged_vectors = (
        LookupTable(median_scales, "dimension", reread=True)
        .attach(vectors)
        .select(
            "dimension",
            (scale <= F.col("usual_scale") + OUTLIER_LOG2_THRESHOLD).alias("is_usual"),
            "embedding",
        )
    )
    means = (
        flagged_vectors.select("*", F.posexplode("embedding").alias("axis", "value"))
        .groupBy("dimension", "axis")
        .agg(
            F.count("*").alias("n"),
            F.avg(F.expr("if(is_usual, value, NULL)")).alias("mean"),
        )
    )
    return means.groupBy("dimension").agg(F.max("n"), collect_in_order("mean", "axis"))


def _block_counts(
    row_counts: dict[int, int], block_components: int, min_blocks: int
) -> Column:
    """Return the block count for each row's dimension, or null if it is not in ``row_counts``."""
    block_count = F.lit(None).cast("int")
    for dim, n in row_counts.items():
        n_blocks = max(-(-n * dim // block_components), min_blocks)
        block_count = F.when(F.col("dimension") == dim, n_blocks).otherwise(block_count)
    return block_count


def _to_matrix(batch: pa.Table | pa.RecordBatch, space: VectorSpace) -> np.ndarray:
    return (
        flatten_to_numpy(batch["embedding"])
        .astype(np.float64)
        .reshape(-1, len(space.centre))
    )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1).view(np.uint64)


def _quantize_batch(batch: pa.RecordBatch, space: VectorSpace) -> pa.RecordBatch:
    """Append the sign bits, the centroid distance, and the cosine between direction and code."""
    directions, radii = space.directions(_to_matrix(batch, space))
    codes = _pack_bits(directions > 0).view(np.int64)
    cosines = np.abs(directions).sum(axis=1) / np.sqrt(directions.shape[1])
    return (
        batch.append_column(
            "code",
            to_list_array(
                codes.ravel(), lengths_to_offsets([codes.shape[1]] * len(batch))
            ),
        )
        .append_column("radius", pa.array(radii))
        .append_column(
            "alignment", pa.array(np.where(radii > 0, np.minimum(cosines, 1), 1))
        )
    )


def estimate_cosines(
    codes: np.ndarray, alignments: np.ndarray, direction: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the cosine between ``direction`` and each encoded vector, with standard errors.

    The direction is quantized to a few bits per component, so its inner product with a code is a
    weighted sum of the popcounts of the code ANDed with each of the direction's bit planes.
    """
    min_value = direction.min()
    step_size = np.ptp(direction) / (2**QUERY_BITS - 1) or 1.0
    levels = np.rint((direction - min_value) / step_size).astype(np.uint8)
    quantized = min_value + step_size * levels
    masked_sums = min_value * np.bitwise_count(codes).sum(axis=1)
    for plane in range(QUERY_BITS):
        popcounts = np.bitwise_count(codes & _pack_bits(levels >> plane & 1)).sum(
            axis=1
        )
        masked_sums += step_size * 2**plane * popcounts
    inner_products = (2 * masked_sums - quantized.sum()) / np.sqrt(len(direction))
    variances = (1 - alignments**2 + ((quantized - direction) ** 2).sum()) / (
        len(direction) - 1
    )
    return inner_products / alignments, np.sqrt(variances) / alignments


def _search_block(
    index_block: pa.Table,
    query_block: pa.Table,
    space: VectorSpace,
    k: int,
    confidence: float,
) -> pa.Table:
    ids, radii, alignments = (
        index_block[name].to_numpy() for name in ("vec_id", "radius", "alignment")
    )
    vectors = _to_matrix(index_block, space)
    queries = _to_matrix(query_block, space)
    directions, query_radii = space.directions(queries)
    codes = (
        flatten_to_numpy(index_block["code"])
        .view(np.uint64)
        .reshape(-1, directions.shape[1] // 64)
    )

    def rerank(indices: np.ndarray, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distances = np.sqrt(((vectors[indices] - query) ** 2).sum(axis=1))
        nearest = np.lexsort((ids[indices], distances))[:k]
        return indices[nearest], distances[nearest]

    matches = [(ids[:0], ids[:0], radii[:0])]
    for query_id, query, direction, radius in zip(
        query_block["vec_id"].to_numpy(), queries, directions, query_radii
    ):
        cosines, std_errors = estimate_cosines(codes, alignments, direction)
        sq_lower_bounds = (
            radii**2
            + radius**2
            - 2 * radii * radius * (cosines + confidence * std_errors)
        )
        candidates = np.flatnonzero(ids != query_id)
        # Rerank the best candidates first to get a distance threshold for pruning the rest.
        indices, distances = rerank(
            candidates[np.argsort(sq_lower_bounds[candidates])[: 4 * k]], query
        )
        sq_threshold = distances.max(initial=0) ** 2 * (1 + 1e-9)
        is_pruned = sq_lower_bounds[candidates] > sq_threshold
        indices, distances = rerank(np.union1d(indices, candidates[~is_pruned]), query)
        matches.append((np.full(len(indices), query_id), ids[indices], distances))
    return pa.table(
        list(map(np.concatenate, zip(*matches))), ["query_id", "vec_id", "score"]
    )

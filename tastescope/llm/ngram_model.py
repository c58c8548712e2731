"""Stupid-backoff language-model scoring (Brants et al., 2007) using aggregations and joins.

For each order, the corpus n-grams are exploded, hash-partitioned and aggregated into a count
table. Scoring joins the exploded n-grams to those tables partition by partition, then shuffles the
counts back to their documents to compute per-document scores.

Documents are batched into blocks of a few megabytes. Each block pre-aggregates its n-grams, so
frequent words do not cause partition skew. It also emits a single row per target partition, which
shuffles several times faster than one row per n-gram.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastescope.llm.batches import (
    lengths_to_offsets,
    flatten_to_numpy,
    to_list_array,
    map_texts,
)
from tastescope.llm.documents import compute_group_count, select_texts
from tastescope.session import shuffles_released
from tastescope.sources.scratch import materialize

ORDER = 3
BACKOFF = 0.4
BLOCK_BYTES = 8 * 1024 * 1024
WORDS_PER_PARTITION = 1_500_000


@dataclass(frozen=True)
class NgramCounts:
    """The total word count of a corpus and one ``(key, count)`` table per n-gram order.

    Text is lower-cased and split into words on ASCII whitespace. A key is an n-gram's 64-bit hash.
    """

    n_words: int
    tables: tuple[DataFrame, ...]


def count_ngrams(corpus: DataFrame, order: int = ORDER) -> NgramCounts:
    """Count all n-grams of up to ``order`` words, for use in scoring other documents."""
    blocks, n_words = _build_word_blocks(corpus, BLOCK_BYTES)
    n_partitions = compute_group_count(
        corpus.sparkSession, n_words, WORDS_PER_PARTITION
    )
    tables = (
        _build_count_table(_explode_ngrams(blocks, n + 1, n_partitions), min_count=1)
        for n in range(order)
    )
    with shuffles_released(corpus.sparkSession):
        return NgramCounts(n_words, tuple(map(materialize, tables)))


def score_with(
    docs: DataFrame, counts: NgramCounts, backoff: float = BACKOFF
) -> DataFrame:
    """Score documents against another corpus's n-gram counts. See ``score_corpus`` for details."""
    blocks, n_words = _build_word_blocks(docs, BLOCK_BYTES)
    n_partitions = compute_group_count(
        docs.sparkSession, max(n_words, counts.n_words), WORDS_PER_PARTITION
    )
    counts_by_order = [
        _join_counts(_explode_ngrams(blocks, n, n_partitions), table, n_partitions)
        for n, table in enumerate(counts.tables, 1)
    ]
    return _score_blocks(
        blocks, counts_by_order, counts.n_words, backoff, leave_out=False
    )


def score_corpus(
    docs: DataFrame,
    order: int = ORDER,
    backoff: float = BACKOFF,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each row against the n-gram counts of all other rows (leave-one-out).

    A word's score is the relative frequency of the longest seen n-gram ending in it, multiplied by
    ``backoff`` for each longer unseen n-gram. An unseen word gets a pseudo-count of ``backoff``.

    Returns ``doc_id``, ``n_words``, ``n_unknown`` (unseen words), ``n_backed_off`` (words whose
    longest n-gram was unseen), ``log_score`` (the sum of natural logarithms) and ``perplexity``.
    Null or blank text has a score of 0 and a null perplexity. IDs are passed through and may be
    null. Duplicate rows are treated as separate documents and contribute to each other's counts.
    """
    blocks, n_words = _build_word_blocks(docs, block_bytes)
    n_partitions = compute_group_count(docs.sparkSession, n_words, WORDS_PER_PARTITION)
    # The aggregation and join share one shuffle; the largest runs first, while storage use is
    # lowest. N-grams that occur only once can be pruned because their leave-one-out count is zero.
    exploded = (_explode_ngrams(blocks, n, n_partitions) for n in range(order, 0, -1))
    counts_by_order = [
        _join_counts(grams, _build_count_table(grams, min_count=2), n_partitions)
        for grams in exploded
    ]
    return _score_blocks(
        blocks, counts_by_order[::-1], n_words, backoff, leave_out=True
    )


def _build_word_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Materialize the documents as ``_Block`` rows and return them with the total word count."""
    schema = "doc_ids array<long>, lengths array<long>, n_words long, words binary, codes binary"
    blocks = map_texts(select_texts(docs), _Block.encode, schema, block_bytes)
    blocks = materialize(blocks.withColumn("block", F.monotonically_increasing_id()))
    return blocks, blocks.agg(F.sum("n_words")).first()[0] or 0


def _build_count_table(grams: DataFrame, min_count: int) -> DataFrame:
    """Aggregate the exploded n-grams into ``(key, count)`` rows within each hash partition."""

    def sum_counts(partition: pa.Table) -> pa.Table:
        pairs = pa.table(
            {
                "key": flatten_to_numpy(partition["keys"]),
                "n": flatten_to_numpy(partition["counts"]),
            }
        )
        totals = pairs.group_by("key", use_threads=False).aggregate([("n", "sum")])
        return totals.rename_columns({"n_sum": "count"}).filter(
            pc.field("count") >= min_count
        )

    return grams.groupBy("part").applyInArrow(sum_counts, "key long, count long")


def _join_counts(grams: DataFrame, table: DataFrame, n_partitions: int) -> DataFrame:
    """Replace the n-gram keys with their ``counts`` from ``table`` and materialize the result."""
    partition_id = F.shiftright(F.shiftrightunsigned("key", 32) * n_partitions, 32)
    cogrouped = grams.groupBy("part").cogroup(
        table.withColumn("part", partition_id).groupBy("part")
    )
    joined = cogrouped.applyInArrow(
        _join_partition, "block long, part long, counts array<long>"
    )
    with shuffles_released(grams.sparkSession):
        return materialize(joined)


def _score_blocks(
    blocks: DataFrame,
    counts_by_order: list[DataFrame],
    n_words: int,
    backoff: float,
    leave_out: bool,
) -> DataFrame:
    """Cogroup each block with its n-gram counts for every order and score its documents."""

    def score_block(block: pa.Table, counts: pa.Table) -> pa.Table:
        # Arrow's pool retains memory freed by this worker's earlier joins; release it for NumPy.
        pa.default_memory_pool().release_unused()
        return _Block(**block.to_pylist()[0]).scores(
            counts, n_words, backoff, leave_out
        )

    tagged_counts = (
        counts.withColumn("n", F.lit(n)) for n, counts in enumerate(counts_by_order, 1)
    )
    counts_by_block = reduce(DataFrame.union, tagged_counts).groupBy("block")
    schema = (
        "doc_id long, n_words long, n_unknown long, n_backed_off long, log_score double"
    )
    scores = (
        blocks.groupBy("block")
        .cogroup(counts_by_block)
        .applyInArrow(score_block, schema)
    )
    return scores.withColumn("perplexity", F.exp(-F.try_divide("log_score", "n_words")))


def _explode_ngrams(blocks: DataFrame, n: int, n_partitions: int) -> DataFrame:
    """Emit one row per block and hash partition, with ascending n-gram keys and their counts."""

    def explode(batches):
        for batch in batches:
            for row in batch.to_struct_array():
                yield _Block(**row.as_py()).exploded(n, n_partitions)

    return blocks.mapInArrow(
        explode, "block long, part long, keys array<long>, counts array<int>"
    )


def _join_partition(grams: pa.Table, table: pa.Table) -> pa.Table:
    """Replace each key with its count from ``table``, defaulting to 0."""
    match_indices = pc.index_in(pc.list_flatten(grams["keys"]), table["key"])
    counts = table["count"].take(match_indices).fill_null(0).to_numpy()
    offsets = lengths_to_offsets(pc.list_value_length(grams["keys"]).to_numpy())
    return grams.select(["block", "part"]).append_column(
        "counts", to_list_array(counts, offsets)
    )


@dataclass(frozen=True)
class _Block:
    """Dictionary-encoded documents: compressed ``codes`` index the distinct hashes in ``words``."""

    block: int
    doc_ids: list[int | None]
    lengths: list[int]
    n_words: int
    words: bytes
    codes: bytes

    @staticmethod
    def encode(docs: pa.RecordBatch) -> pa.RecordBatch:
        tokens = pc.ascii_split_whitespace(pc.utf8_lower(docs["text"]))
        is_word = pc.not_equal(tokens.flatten(), "")
        doc_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        words = tokens.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
        # Split the codes into byte planes for better compression: most high bytes are zero.
        byte_planes = words.indices.to_numpy().view(np.uint8).reshape(-1, 4).T.tobytes()
        return pa.record_batch(
            {
                "doc_ids": to_list_array(
                    docs["doc_id"], lengths_to_offsets([len(docs)])
                ),
                "lengths": [np.bincount(doc_indices, minlength=len(docs))],
                "n_words": [len(words)],
                "words": [
                    b"".join(map(xxhash.xxh3_64_digest, words.dictionary.to_pylist()))
                ],
                "codes": [pa.compress(byte_planes, "zstd", asbytes=True)],
            }
        )

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys and last-word positions of all n-grams that lie within one document."""
        byte_planes = np.frombuffer(
            pa.decompress(self.codes, 4 * self.n_words, "zstd"), np.uint8
        )
        codes = np.stack(np.split(byte_planes, 4), axis=1).ravel().view(np.int32)
        keys = word_hashes = np.frombuffer(self.words, np.uint64)[codes]
        for _ in range(n - 1):
            keys = (
                np.roll((keys ^ (keys >> 29)) * np.uint64(0x9E3779B97F4A7C15), 1)
                + word_hashes
            )
        first_ends = np.repeat(
            lengths_to_offsets(self.lengths)[:-1] + n - 1, self.lengths
        )
        ends = np.flatnonzero(np.arange(self.n_words) >= first_ends).astype(np.int32)
        return keys[ends], ends

    def exploded(self, n: int, n_partitions: int) -> pa.RecordBatch:
        keys, counts = np.unique(self.ngrams(n)[0], return_counts=True)
        partition_ids, sizes = np.unique(
            (keys >> 32) * np.uint64(n_partitions) >> 32, return_counts=True
        )
        return pa.record_batch(
            {
                "block": np.full(len(partition_ids), self.block),
                "part": partition_ids.view(np.int64),
                "keys": to_list_array(keys.view(np.int64), lengths_to_offsets(sizes)),
                "counts": to_list_array(
                    counts.astype(np.int32), lengths_to_offsets(sizes)
                ),
            }
        )

    def scores(
        self, ngram_counts: pa.Table, n_words: int, backoff: float, leave_out: bool
    ) -> pa.Table:
        """Score each word from the joined ``ngram_counts`` and aggregate per document."""
        lengths = np.array(self.lengths)
        doc_indices = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        lookup_counts = partial(
            self._seen, ngram_counts, doc_indices if leave_out else None
        )
        lower_order_counts, _ = lookup_counts(1)
        is_unknown = lower_order_counts == 0
        is_backed_off = lower_order_counts == 0
        corpus_sizes = np.maximum(n_words - lengths * leave_out, 1)
        word_scores = (
            np.where(is_unknown, backoff, lower_order_counts)
            / corpus_sizes[doc_indices]
        )
        for n in range(2, (pc.max(ngram_counts["n"]).as_py() or 1) + 1):
            counts, ends = lookup_counts(n)
            hits = ends[counts[ends] > 0]
            misses = ends[counts[ends] == 0]
            word_scores[hits] = counts[hits] / np.maximum(
                lower_order_counts[hits - 1], counts[hits]
            )
            word_scores[misses] *= backoff
            is_backed_off[misses] = True
            lower_order_counts = counts
        sum_by_doc = partial(np.bincount, minlength=len(lengths))
        return pa.table(
            {
                "doc_id": pa.array(self.doc_ids, pa.int64()),
                "n_words": lengths,
                "n_unknown": sum_by_doc(doc_indices[is_unknown]),
                "n_backed_off": sum_by_doc(doc_indices[is_backed_off]),
                "log_score": sum_by_doc(doc_indices, np.log(word_scores)).astype(
                    np.float64
                ),
            }
        )

    def _seen(
        self, ngram_counts: pa.Table, doc_indices: np.ndarray | None, n: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up the count of the n-gram ending at each word, leave-one-out if given ``doc_indices``."""
        keys, ends = self.ngrams(n)
        # Sort by key, then position, so an n-gram's occurrences within a document are contiguous.
        sort_indices = np.argsort(keys)
        keys = keys[sort_indices]
        occurrences = np.sort(
            np.cumsum(np.diff(keys, prepend=keys[:1]) != 0) << 32 | ends[sort_indices]
        )
        del keys, sort_indices
        key_indices = (occurrences >> 32).astype(np.int32)
        positions = occurrences.astype(np.int32)
        totals = flatten_to_numpy(
            ngram_counts.filter(pc.field("n") == n).sort_by("part")["counts"]
        )[key_indices]
        if doc_indices is not None:
            run_boundaries = np.diff(key_indices, prepend=-1) | np.diff(
                doc_indices[positions], prepend=-1
            )
            in_doc_counts = np.diff(
                np.flatnonzero(run_boundaries), append=len(occurrences)
            )
            totals -= np.repeat(in_doc_counts, in_doc_counts)
        counts = np.zeros(self.n_words, np.int64)
        counts[positions] = np.maximum(totals, 0, out=totals)
        return counts, ends

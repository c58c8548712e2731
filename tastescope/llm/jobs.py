"""Batch jobs that turn Parquet documents into cleaned text, spans, token ids and sequences."""

from pyspark.sql import DataFrame, SparkSession

from tastescope.llm import (
    bpe,
    line_dedup,
    nearest_neighbours,
    ngram_model,
    packing,
    pii,
    quality,
    simhash,
    substring_dedup,
    toxicity,
)
from tastescope.llm.pieces import split_into_pieces
from tastescope.sources.tables import write_table


def filter_quality(spark: SparkSession, documents: str, output: str) -> DataFrame:
    """Write the documents that pass the quality rules, with failing lines removed."""
    return write_table(quality.filter_documents(spark.read.parquet(documents)), output)


def drop_shared_lines(
    spark: SparkSession,
    documents: str,
    output: str,
    min_documents: int = line_dedup.MIN_DOCUMENTS,
) -> DataFrame:
    """Remove lines found in at least ``min_documents`` documents and write the result."""
    docs = spark.read.parquet(documents)
    return write_table(line_dedup.drop_shared_lines(docs, min_documents), output)


def drop_near_duplicates(
    spark: SparkSession,
    documents: str,
    output: str,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Write one document from each cluster of near duplicates."""
    docs = spark.read.parquet(documents)
    return write_table(
        simhash.drop_near_duplicates(docs, max_distance=max_distance), output
    )


def remove_repeats(
    spark: SparkSession,
    documents: str,
    output: str,
    min_length: int = substring_dedup.MIN_LENGTH,
) -> DataFrame:
    """Remove long duplicate substrings and write the remaining bytes and the removed ranges."""
    docs = spark.read.parquet(documents)
    return write_table(substring_dedup.remove_repeats(docs, min_length), output)


def redact_personal_data(spark: SparkSession, documents: str, output: str) -> DataFrame:
    """Write the documents with each PII span replaced by its entity type."""
    docs = spark.read.parquet(documents)
    return write_table(pii.redact(docs, pii.fit_span_classifier(docs)), output)


def score_toxicity(
    spark: SparkSession, documents: str, labels: str, output: str
) -> DataFrame:
    """Train on ``(doc_id, toxic)`` labels, then write toxicity scores and toxic spans."""
    docs = spark.read.parquet(documents)
    model = toxicity.train(toxicity.tag_words(docs, spark.read.parquet(labels)))
    return write_table(toxicity.score(docs, model), output)


def score_fluency(
    spark: SparkSession,
    documents: str,
    output: str,
    corpus: str | None = None,
    order: int = ngram_model.ORDER,
) -> DataFrame:
    """Write n-gram scores using counts from ``corpus``, or leave-one-out counts if omitted."""
    docs = spark.read.parquet(documents)
    if corpus is None:
        return write_table(ngram_model.score_corpus(docs, order), output)
    counts = ngram_model.count_ngrams(spark.read.parquet(corpus), order)
    return write_table(ngram_model.score_with(docs, counts), output)


def encode_documents(
    spark: SparkSession, documents: str, tokenizer: str, output: str
) -> DataFrame:
    """Encode each document using a BPE tokenizer file and write the token ids."""
    return write_table(bpe.encode(spark.read.parquet(documents), tokenizer), output)


def pack_sequences(
    spark: SparkSession,
    documents: str,
    tokenizer: str,
    end_id: int,
    output: str,
    capacity: int = packing.CAPACITY,
) -> DataFrame:
    """Write training sequences of at most ``capacity`` token ids, with document offsets."""
    chunks = split_into_pieces(
        spark.read.parquet(documents), tokenizer, capacity, end_id
    )
    return write_table(
        packing.assemble_sequences(packing.pack(chunks, capacity)), output
    )


def find_neighbours(
    spark: SparkSession, embeddings: str, queries: str, output: str, top: int = 10
) -> DataFrame:
    """Write each query's ``top`` nearest neighbours; both inputs are ``(vec_id, embedding)``."""
    index = nearest_neighbours.build_index(spark.read.parquet(embeddings))
    return write_table(
        nearest_neighbours.search(index, spark.read.parquet(queries), top), output
    )

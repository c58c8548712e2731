"""Queries that run each operator with its default settings on a full table in a data directory.

Results cover every document, with long texts and token id lists replaced by their hashes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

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
from tastescope.llm.documents import read_corpus_table, read_documents
from tastescope.llm.pieces import split_into_pieces
from tastescope.llm.tokenizer_files import tokenizer_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 0
FOLDS = 5
QUERY_STRIDE = 100


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out stupid-backoff trigram model."""
    return ngram_model.score_corpus(read_documents(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the line-level filters."""
    report = quality.assess_quality(read_documents(spark, data_dir))
    n_failed = F.size("failed_lines").cast("long")
    return report.withColumn("n_failed_lines", n_failed).drop("failed_lines", "text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a fifth of the ids from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
    docs = read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scores = toxicity.score(docs, toxicity.train(toxicity.tag_words(docs, labels)))
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "spans",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the position of each piece."""
    return packing_plan(read_documents(spark, data_dir), tokenizer_dir)


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the packed position of each piece of ``docs`` and a checksum of its token ids."""
    tokenizer_file = tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    pieces = split_into_pieces(docs, tokenizer_file, packing.CAPACITY, END_OF_DOCUMENT)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of each whose id is divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return nearest_neighbours.search(nearest_neighbours.build_index(vectors), queries)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing all repeated 400-byte substrings."""
    return substring_dedup.remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document and count the validated ones by kind."""
    docs = read_documents(spark, data_dir)
    detections = pii.find_spans(docs, pii.fit_span_classifier(docs))
    validated_spans = F.filter("spans", lambda span: span["checked"])

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(validated_spans, lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    return detections.select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(_format_spans(validated_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with the word-level BPE tokenizer, then decode the token ids."""
    tokenizer_file = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    token_ids = F.col("ids")
    return bpe.encode(read_documents(spark, data_dir), tokenizer_file).select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", token_ids.cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decode(token_ids, tokenizer_file), 256).alias("decoded_sha256"),
    )


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing lines that occur in ten or more documents."""
    report = line_dedup.line_report(read_documents(spark, data_dir))
    return report.withColumn("kept_sha256", F.sha2("text", 256)).drop("text")


def _format_spans(spans: Column) -> Column:
    entries = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.concat_ws(",", entries)

"""Corpus table readers and helpers for keying, joining and updating documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastescope.llm.expressions import null_to_empty
from tastescope.operators.joins import LookupTable
from tastescope.session import get_shuffle_partitions
from tastescope.sources.filesystem import total_bytes
from tastescope.sources.tables import table_path

DOCUMENT_KEY_SCHEMA = "identity struct<doc_id: long, hash: long>"

# Spark's minimum file split size. With less input than this per core, some cores sit idle.
MIN_SPLIT_BYTES = 4 * 1024 * 1024


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning if its files are too small to use every core."""
    docs = read_corpus_table(spark, data_dir, "documents")
    size_bytes = total_bytes(spark, table_path(data_dir, "documents"))
    if size_bytes >= spark.sparkContext.defaultParallelism * MIN_SPLIT_BYTES:
        return docs
    return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` with nulls replaced by empty strings."""
    return docs.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )


def document_key() -> Column:
    """Build a document join key that works even when ``doc_id`` is null or duplicated."""
    key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("hash")
    )
    return key.alias("identity")


def join_by_document_key(
    lookup: LookupTable, docs: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join documents to a per-document lookup table; skew detection reads only the ids."""
    return lookup.attach(docs, how, screen="identity.doc_id")


def document_struct() -> Column:
    """Pack all input columns into a ``document`` struct so temporary columns cannot collide."""
    return F.struct("*").alias("document")


def with_text(df: DataFrame, text: Column) -> DataFrame:
    """Unpack ``document`` with a new text, updating any ``n_chars`` where the text changed."""
    document = F.col("document")
    schema = df.schema["document"].dataType
    updated = document.withField("text", text)
    if "n_chars" in schema.names:
        updated = updated.withField(
            "n_chars", F.length(text).cast(schema["n_chars"].dataType)
        )
    result = F.when(text.eqNullSafe(document["text"]), document).otherwise(updated)
    return df.select(result.alias("document")).select("document.*")


def compute_group_count(spark: SparkSession, total: int, group_size: int) -> int:
    """Return ``ceil(total / group_size)``, or the shuffle partition count if that is larger.

    This keeps groups small without leaving cores idle.
    """
    return max(-(-total // group_size), get_shuffle_partitions(spark))

"""TF-IDF weights as a table with one row per document and term.

A term is either a hash bucket or the token itself. Its weight is ``tf · ln((N + 1) / (df + 1))``.
"""

from dataclasses import dataclass

from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastescope.functions.arrays import sparse_vector
from tastescope.functions.planning import evaluate_once
from tastescope.operators.joins import LookupTable
from tastescope.operators.ranking import score_sort_order, top_per_group
from tastescope.sources.schemas import TERMS
from tastescope.sources.scratch import materialize
from tastescope.sources.tables import write_table

NUM_BUCKETS = 10_000

_SAVED_TABLES = ("documents", "frequencies", "weights")


@dataclass(frozen=True)
class TfIdfIndex:
    """A TF-IDF index of a corpus.

    Attributes:
        documents: ``(id, lang)`` for every document, including those without tokens.
        counts: ``(id, lang, term, tf)``, which is cheaper to read than the weights.
        frequencies: ``(term, df, idf)``, plus ``lang`` if fitted per language.
        weights: ``(id, lang, term, tf, df, weight)``.
    """

    documents: DataFrame
    counts: DataFrame
    frequencies: DataFrame
    weights: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        buckets: int | None = NUM_BUCKETS,
        per_language: bool = True,
    ) -> "TfIdfIndex":
        """Build an index from ``(id, lang, tokens)`` documents, tokenizing each text only once.

        With ``buckets=None``, tokens are not hashed. ``per_language`` computes IDF separately for
        each language and drops documents with a null ``lang``.
        """
        keys = ["lang"] if per_language else []
        if per_language:
            documents = documents.filter(F.col("lang").isNotNull())
        term_rows = materialize(_term_rows(documents, buckets))
        doc_ids = term_rows.filter("is_first").select("id", "lang")
        counts = term_rows.filter(F.col("term").isNotNull()).drop("is_first")
        return cls.of_counts(
            doc_ids, counts, _compute_document_frequencies(doc_ids, counts, keys)
        )

    @classmethod
    def of_counts(
        cls, documents: DataFrame, counts: DataFrame, frequencies: DataFrame
    ) -> "TfIdfIndex":
        """Build an index from precomputed term counts and document frequencies."""
        idf_lookup = LookupTable(
            frequencies, *frequencies.drop("df", "idf").columns, reread=True
        )
        weights = idf_lookup.attach(counts).select(
            *counts.columns, "df", _tfidf_weight()
        )
        return cls(documents, counts, idf_lookup.table, weights)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TfIdfIndex":
        """Load an index written by ``save``, so it can be searched without the source texts."""
        documents, frequencies, weights = (
            spark.read.parquet(f"{path}/{name}") for name in _SAVED_TABLES
        )
        return cls(documents, weights.drop("df", "weight"), frequencies, weights)

    def save(self, path: str) -> "TfIdfIndex":
        """Write the index as tables under ``path`` and return an index backed by them."""
        documents, frequencies, weights = (
            write_table(getattr(self, name), f"{path}/{name}") for name in _SAVED_TABLES
        )
        return TfIdfIndex(documents, weights.drop("df", "weight"), frequencies, weights)

    def in_language(self, lang: str) -> "TfIdfIndex":
        """Filter the index to one language without recomputing the weights."""
        documents, counts, weights = (
            table.filter(F.col("lang") == lang)
            for table in (self.documents, self.counts, self.weights)
        )
        return TfIdfIndex(documents, counts, self.frequencies, weights)

    def extended_to(self, documents: DataFrame) -> "TfIdfIndex":
        """Index new ``(id, lang, tokens)`` documents using this per-language index's frequencies.

        Buckets unseen in a language get a ``df`` of 0. Documents in unknown languages are dropped.
        """
        sizes = LookupTable(
            self.documents.groupBy("lang").agg(F.count("*").alias("size")), "lang"
        )
        term_rows = materialize(sizes.attach(_term_rows(documents, NUM_BUCKETS)))
        counts = term_rows.filter(F.col("term").isNotNull())
        distinct_terms = counts.select("lang", "term", "size").distinct()
        doc_freqs = distinct_terms.join(
            self.frequencies, ["lang", "term"], "left"
        ).fillna(0, "df")
        frequencies = doc_freqs.withColumn(
            "idf", inverse_document_frequency(F.col("size"), F.col("df"))
        )
        doc_ids = term_rows.filter("is_first").select("id", "lang")
        return self.of_counts(
            doc_ids, counts.drop("is_first", "size"), frequencies.drop("size")
        )

    def weigh(self, counts: DataFrame) -> DataFrame:
        """Add ``idf`` and ``weight`` to the term counts of a few indexed or new documents.

        Out-of-vocabulary terms are dropped.
        """
        idf_table = self.frequencies.drop("df")
        return counts.join(idf_table, idf_table.drop("idf").columns).select(
            "*", _tfidf_weight()
        )


def inverse_document_frequency(num_docs: Column, doc_freq: Column) -> Column:
    """Return the smoothed IDF of a term that occurs in ``doc_freq`` of ``num_docs`` documents."""
    return F.ln((num_docs + 1) / (doc_freq + 1))


def build_term_lists(documents: DataFrame) -> DataFrame:
    """Return ``(id, lang, terms)``, with one ``(term, tf)`` array entry per non-empty bucket."""
    terms = F.arrays_zip("hashed.indices", "hashed.values").cast(TERMS)
    return _hash_tokens(documents, NUM_BUCKETS).select(
        "id", "lang", terms.alias("terms")
    )


def count_terms(documents: DataFrame, buckets: int | None = NUM_BUCKETS) -> DataFrame:
    """Compute term frequencies as ``(id, lang, term, tf)`` without a shuffle."""
    return (
        _term_rows(documents, buckets)
        .filter(F.col("term").isNotNull())
        .drop("is_first")
    )


def to_dense_vectors(weights: DataFrame, buckets: int = NUM_BUCKETS) -> DataFrame:
    """Convert hashed weights to dense ``(id, lang, features)`` rows with one value per bucket."""
    entries = F.sort_array(F.collect_list(F.struct("term", "weight"))).alias("entries")
    vector = sparse_vector(buckets, F.col("entries.term"), F.col("entries.weight"))
    documents = weights.groupBy("id", "lang").agg(entries)
    return documents.select("id", "lang", vector_to_array(vector).alias("features"))


def extract_keywords(index: TfIdfIndex, k: int = 10) -> DataFrame:
    """Return each document's top ``k`` terms by weight, keeping only positive weights."""
    positive_weights = index.weights.filter(F.col("weight") > 0)
    top_terms = top_per_group(
        positive_weights, ["id"], score_sort_order("weight", "term"), k
    )
    return top_terms.select("id", "lang", "rank", "term", "weight")


def count_bucket_collisions(
    documents: DataFrame, buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Count distinct tokens per language and hash bucket, and report the most frequent one."""
    vocabulary = (
        documents.filter(F.col("lang").isNotNull())
        .select("lang", F.explode("tokens").alias("token"))
        .groupBy("lang", "token")
        .agg(F.count("*").alias("n"))
    )
    hashed = _hash_tokens(vocabulary.withColumn("tokens", F.array("token")), buckets)
    return hashed.groupBy("lang", F.col("hashed.indices")[0].alias("bucket")).agg(
        F.count("*").alias("n_terms"),
        F.sum("n").alias("n_tokens"),
        F.min(F.struct(-F.col("n"), "token"))["token"].alias("top_term"),
        F.max("n").alias("top_count"),
    )


def _hash_tokens(documents: DataFrame, buckets: int) -> DataFrame:
    """Add ``hashed``, a struct of non-empty bucket ``indices`` and their counts in ``values``."""
    hashing_tf = HashingTF(inputCol="tokens", outputCol="hashed", numFeatures=buckets)
    return hashing_tf.transform(documents).withColumn("hashed", F.unwrap_udt("hashed"))


def _term_rows(documents: DataFrame, buckets: int | None) -> DataFrame:
    """Return term counts with ``is_first`` set on one row per document, including empty ones."""
    rows = (
        _token_rows(documents) if buckets is None else _bucket_rows(documents, buckets)
    )
    is_first = F.coalesce("pos", F.lit(0)) == 0
    return rows.select(
        "id", "lang", "term", F.col("tf").cast("bigint"), is_first.alias("is_first")
    )


def _bucket_rows(documents: DataFrame, buckets: int) -> DataFrame:
    rows = _hash_tokens(documents, buckets).select(
        "id",
        "lang",
        "hashed.values",
        F.posexplode_outer("hashed.indices").alias("pos", "term"),
    )
    return rows.withColumn("tf", F.get("values", "pos"))


def _token_rows(documents: DataFrame) -> DataFrame:
    """Count tokens within each row by sorting and run-length encoding them."""
    ordered = documents.select(
        "id", "lang", evaluate_once(F.sort_array("tokens")).alias("tokens")
    )
    run_ends = F.filter(
        F.sequence(F.lit(0), F.size("tokens")),
        lambda i: ~F.get("tokens", i).eqNullSafe(F.get("tokens", i + 1)),
    )
    runs = ordered.withColumn("ends", run_ends).select(
        "*", F.posexplode_outer("ends").alias("pos", "end")
    )
    previous_end = F.coalesce(F.get("ends", F.col("pos") - 1), F.lit(-1))
    return runs.withColumns(
        {"term": F.get("tokens", "end"), "tf": F.col("end") - previous_end}
    )


def _compute_document_frequencies(
    documents: DataFrame, counts: DataFrame, keys: list[str]
) -> DataFrame:
    doc_freqs = counts.groupBy(*keys, "term").agg(F.count("*").alias("df"))
    sizes = documents.groupBy(*keys).agg(F.count("*").alias("size"))
    joined = (
        doc_freqs.join(sizes, keys)
        if keys
        else doc_freqs.withColumn("size", sizes.scalar())
    )
    return joined.select(
        *doc_freqs.columns,
        inverse_document_frequency(F.col("size"), F.col("df")).alias("idf"),
    )


def _tfidf_weight() -> Column:
    return (F.col("tf") * F.col("idf")).alias("weight")

"""A persistent TF-IDF index that upserts courses incrementally, without rereading old texts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastescope.operators.tfidf import (
    TfIdfIndex,
    inverse_document_frequency,
    build_term_lists,
)
from tastescope.sources import stores
from tastescope.sources.scratch import materialize


class CourseIndex:
    """Per-course term counts and per-language document frequencies.

    Each course is committed with its previous version, and frequency updates are derived from that
    commit. If a merge fails between the two writes, the next operation completes it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._courses = stores.course_terms(spark, path)
        self._frequencies = stores.term_frequencies(spark, path)

    def is_new(self) -> bool:
        """Return whether the index has no commits yet."""
        return self._courses.last_commit() < 0

    def upsert(self, documents: DataFrame) -> None:
        """Upsert ``(id, lang, tokens)`` documents, fully replacing any with the same id."""
        self._catch_up()
        commit = self._courses.last_commit() + 1
        incoming = build_term_lists(documents).select(
            "id", F.struct("lang", "terms").alias("version")
        )
        existing = self._courses.read().select("id", F.col("version").alias("replaced"))
        changes = incoming.join(existing, "id", "left").withColumn(
            "delivery", F.lit(commit)
        )
        self._courses.upsert(changes, commit)
        self._catch_up()

    def merge(self, documents: DataFrame) -> DataFrame:
        """Upsert and publish; return each bucket's ``n``, ``df`` and ``idf`` before and after."""
        self._catch_up()
        before = materialize(self._frequencies.read()).withColumnRenamed(
            "df", "df_before"
        )
        self.upsert(documents)
        self._courses.publish()
        after = self._frequencies.publish().withColumnRenamed("df", "df_after")
        by_term = before.unionByName(after, allowMissingColumns=True).groupBy(
            "lang", "term"
        )
        frequencies = by_term.sum("df_before", "df_after").toDF(
            "lang", "bucket", "df_before", "df_after"
        )
        frequencies = frequencies.fillna(0, ["df_before", "df_after"])
        corpus_sizes = (
            frequencies.filter("bucket IS NULL")
            .drop("bucket")
            .toDF("lang", "n_before", "n_after")
        )
        idf_cols = (
            inverse_document_frequency(
                F.col(f"n_{suffix}"), F.col(f"df_{suffix}")
            ).alias(f"idf_{suffix}")
            for suffix in ("before", "after")
        )
        used_buckets = frequencies.filter(
            "bucket IS NOT NULL AND df_before + df_after > 0"
        ).join(corpus_sizes, "lang")
        count_cols = ("n_before", "n_after", "df_before", "df_after")
        return used_buckets.select("lang", "bucket", *count_cols, *idf_cols)

    def current(self) -> TfIdfIndex:
        """Return the index of the merged catalogue, equivalent to a full rebuild."""
        self._catch_up()
        courses = self._courses.read().select("id", "version.*").dropna(subset="lang")
        stored_frequencies = self._frequencies.read().filter("df > 0")
        corpus_sizes = stored_frequencies.filter("term IS NULL").select(
            "lang", F.col("df").alias("size")
        )
        idf = inverse_document_frequency(F.col("size"), F.col("df")).alias("idf")
        frequencies = (
            stored_frequencies.dropna()
            .join(corpus_sizes, "lang")
            .select("lang", "term", "df", idf)
        )
        term_counts = courses.select("id", "lang", F.inline("terms"))
        return TfIdfIndex.of_counts(
            courses.select("id", "lang"), term_counts, frequencies
        )

    def _catch_up(self) -> None:
        """Apply the latest course commit to the document frequencies, unless already applied."""
        commit = self._courses.last_commit()
        changes = self._courses.read().filter(F.col("delivery") == commit)

        def compute_deltas(version_col: str, sign: int) -> DataFrame:
            terms = F.explode(
                F.array_append(f"{version_col}.terms.term", F.lit(None).cast("int"))
            )
            return changes.select(
                f"{version_col}.lang", terms.alias("term"), F.lit(sign).alias("df")
            )

        deltas = (
            compute_deltas("version", 1)
            .union(compute_deltas("replaced", -1))
            .dropna(subset="lang")
        )
        self._frequencies.upsert(
            deltas.groupBy("lang", "term").agg(F.sum("df").alias("df")), commit
        )

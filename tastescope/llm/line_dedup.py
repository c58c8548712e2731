"""Cross-document line deduplication using only built-in DataFrame functions.

Only 128-bit line hashes are counted and joined. Document text is shuffled at most once, to join it
with the positions of the lines to drop.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastescope.llm.documents import (
    join_by_document_key,
    document_key,
    document_struct,
    with_text,
)
from tastescope.llm.expressions import (
    WHITESPACE,
    WORD,
    ascii_lower,
    let,
    split_lines,
    null_to_empty,
)
from tastescope.operators.joins import LookupTable
from tastescope.session import shuffles_released
from tastescope.sources.scratch import materialize

MIN_DOCUMENTS = 10


def line_report(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped`` and the remaining ``text`` for each input row.

    Lines are compared after trimming ASCII whitespace and lowercasing ASCII letters. A line found
    in at least ``min_documents`` documents is removed from all of them; blank lines are always
    kept. Null or empty text counts as one blank line. Rows with the same id (including null) and
    the same text count as one document, but each still produces an output row.
    """
    deduplicated = _remove_shared_lines(docs.select("doc_id", "text"), min_documents)
    return deduplicated.select(
        "document.doc_id",
        F.size(split_lines(F.col("document.text"))).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        null_to_empty("text").alias("text"),
    )


def drop_shared_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Remove shared lines as in ``line_report``, preserving all rows, columns and null texts."""
    return with_text(_remove_shared_lines(docs, min_documents), F.col("text"))


def _remove_shared_lines(docs: DataFrame, min_documents: int) -> DataFrame:
    with shuffles_released(docs.sparkSession):
        lines = materialize(_hash_lines(docs))
        doc_frequencies = (
            lines.select("key", "identity").distinct().groupBy("key").count()
        )
        frequent_keys = doc_frequencies.filter(F.col("count") >= min_documents).select(
            "key"
        )
        shared_lines = LookupTable(frequent_keys, "key", reread=True).attach(
            lines, "left_semi"
        )
        dropped_positions = shared_lines.groupBy("identity").agg(
            F.collect_set("position").alias("dropped")
        )
        dropped_lookup = LookupTable(dropped_positions, "identity", reread=True)
    joined = join_by_document_key(
        dropped_lookup, docs.select(document_key(), document_struct()), "left"
    )
    return joined.withColumn(
        "text", _rebuild_text(F.col("document.text"), F.col("dropped"))
    )


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return ``identity``, ``position`` and the MD5 ``key`` of every non-blank line."""
    lines = docs.select(document_key(), "text").select(
        "identity", F.posexplode(split_lines(F.col("text"))).alias("position", "line")
    )
    key = F.unhex(F.md5(ascii_lower(F.btrim("line", F.lit(WHITESPACE)))))
    return lines.filter(F.col("line").rlike(WORD)).select(
        "identity", "position", key.alias("key")
    )


def _rebuild_text(text: Column, dropped_positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_positions
        )
        return F.array_join(
            F.transform(positions, lambda position: lines[position]), "\n"
        )

    return F.when(dropped_positions.isNull(), text).otherwise(
        let(split_lines(text), join_remaining_lines)
    )

"""Readers for raw text and JSON Lines files."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastescope.sources import schemas

logger = logging.getLogger(__name__)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the UTF-8 text files at ``path`` as ``(file_name, line)`` rows.

    A large file may be split into part files under a ``file_name=<name>`` partition directory.
    """
    df = _load_files(spark, path, "text")
    return df.select(_file_name(df), line_text())


def read_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read like ``read_lines``, adding a ``position`` that sorts by file name, then line order."""
    df = _load_files(spark, path, "text")
    position = F.struct(
        _file_name(df),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    return df.select(_file_name(df), line_text(), position.alias("position"))


def list_file_names(spark: SparkSession, path: str) -> DataFrame:
    """List the ``file_name`` of each non-empty file at ``path`` without reading its content."""
    df = _load_files(spark, path, "binaryFile")
    return df.select(_file_name(df)).distinct()


def line_text() -> Column:
    """Return the ``line`` column of an LF-delimited text source, stripping a trailing CR."""
    value = F.col("value")
    without_cr = F.left(value, F.length(value) - 1)
    return F.when(value.endswith("\r"), without_cr).otherwise(value).alias("line")


def read_courses(
    spark: SparkSession, path: str, extra_fields: Sequence[str] = ()
) -> DataFrame:
    """Read ``(id, lang, description)`` from JSON Lines, renaming ``desc`` to ``description``.

    ``extra_fields`` lists additional fields, such as ``title`` (a string by default) or
    ``tags:array<string>``. Records that are corrupt or have no id are dropped, and their count is
    logged as a warning.
    """
    field_specs = (field.partition(":") for field in extra_fields)
    extra_ddl = "".join(
        f", `{name}` {data_type or 'string'}" for name, _, data_type in field_specs
    )
    records = spark.read.schema(
        f"id bigint, lang string, `desc` string{extra_ddl}"
    ).json(path)
    _warn_corrupt_records(records, F.col("id").isNull(), path)
    return records.filter(F.col("id").isNotNull()).withColumnRenamed(
        "desc", "description"
    )


def read_audience(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``autousers`` list from each JSON Lines record; ids may be strings or numbers.

    The count of corrupt records is logged as a warning.
    """
    reader = spark.read.schema(f"{schemas.AUDIENCE}, error string")
    records = reader.json(path, columnNameOfCorruptRecord="error")
    _warn_corrupt_records(
        records, F.col("error").isNotNull() & F.col("autousers").isNull(), path
    )
    return records.drop("error")


def read_histories(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(uid, gender_age, visits)`` from JSON Lines, with 64-bit millisecond timestamps."""
    return spark.read.schema(schemas.HISTORIES).json(path)


def _warn_corrupt_records(records: DataFrame, is_corrupt: Column, path: str) -> None:
    n_corrupt, total = records.agg(F.count_if(is_corrupt), F.count("*")).first()
    if n_corrupt:
        logger.warning(
            "%d of %d records in %s are unreadable and left out", n_corrupt, total, path
        )


def _load_files(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    reader = spark.read.format(file_format).option("lineSep", "\n")
    df = reader.load(path)
    if dict(df.dtypes).get("file_name", "string") == "string":
        return df
    # Spark inferred a numeric or date partition column; reload as string to keep the exact names.
    return reader.schema(df.drop("file_name").schema.add("file_name", "string")).load(
        path
    )


def _file_name(df: DataFrame) -> Column:
    if "file_name" in df.columns:
        return F.coalesce("file_name", F.lit("")).alias("file_name")
    # Spark reports a URI-encoded name in which "+" is literal; escape it so url_decode keeps it.
    escaped = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    return F.url_decode(escaped).alias("file_name")

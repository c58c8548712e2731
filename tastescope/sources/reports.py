"""Report writers for users and downstream systems. Reruns overwrite the output."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tastescope.sources.filesystem import concatenate_files, glob_paths
from tastescope.sources.scratch import new_temp_path
from tastescope.sources.tables import safe_overwrite_writer


def write_json_lines(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` to a directory as JSON Lines and read it back."""
    safe_overwrite_writer(df, path, *partition_by).json(path, ignoreNullFields=False)
    return df.sparkSession.read.schema(df.schema).json(path).select(*df.columns)


def write_json_report(report: DataFrame, path: str) -> DataFrame:
    """Write a one-row report as a single JSON file and read it back."""
    spark = report.sparkSession
    _write_single_file(spark, report.coalesce(1).write.format("json"), path)
    return spark.read.schema(report.schema).json(path)


def write_ranking(ranking: DataFrame, path: str, decimals: int | None = None) -> None:
    """Write a ranking's ``domain`` and ``metric`` to a single TSV file, ordered by ``rank``.

    ``decimals`` sets the number of decimal places. A null metric is written as an empty field.
    """
    metric = F.col("metric")
    if decimals is not None:
        metric = F.when(metric.isNotNull(), F.format_string(f"%.{decimals}f", metric))
    df = (
        ranking.coalesce(1)
        .sortWithinPartitions("rank")
        .select("domain", metric.alias("metric"))
    )
    writer = df.write.format("csv").options(
        sep="\t",
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    _write_single_file(ranking.sparkSession, writer, path)


def write_neighbour_map(df: DataFrame, path: str) -> DataFrame:
    """Write ``{"<seed id>": [neighbour ids], ...}`` as a single JSON file and read it back.

    Tasks write one line per seed, and the part files are streamed between the enclosing braces, so
    the full map is never held in memory. ``df`` is evaluated more than once.
    """
    spark = df.sparkSession
    staging_dir = new_temp_path(df.sparkSession)
    comma = F.when(F.col("seed_id") == df.agg(F.max("seed_id")).scalar(), "").otherwise(
        ","
    )
    entry = F.concat(
        F.lit('"'), "seed_id", F.lit('":'), F.to_json("neighbour_ids"), comma
    )
    df.orderBy("seed_id").select(entry).write.text(staging_dir, compression="none")
    parts = sorted(
        glob_paths(spark, f"{staging_dir}/part-*"), key=lambda part: (len(part), part)
    )
    concatenate_files(spark, parts, path, "{\n", "}\n")
    return read_neighbour_map(spark, path)


def read_neighbour_map(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_neighbour_map`` as ``(seed_id, neighbour_ids)``."""
    entries = spark.read.text(path).filter(F.col("value").startswith('"'))
    seed_id, ids_json = (
        F.regexp_extract("value", r'"(.*)":(.*\])', group) for group in (1, 2)
    )
    neighbour_ids = F.from_json(ids_json, "array<bigint>").alias("neighbour_ids")
    return entries.select(seed_id.cast("bigint").alias("seed_id"), neighbour_ids)


def _write_single_file(spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
    """Stage a single-partition write and copy it to ``path`` only after it succeeds."""
    staging_dir = new_temp_path(spark)
    writer.save(staging_dir)
    concatenate_files(spark, glob_paths(spark, f"{staging_dir}/part-*"), path)

"""Readers and writers for Parquet tables."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tastescope.sources.filesystem import ensure_replaceable
from tastescope.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir`` using its schema in ``TABLES``."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the table at ``path`` and read it back to avoid recomputing ``df``."""
    safe_overwrite_writer(df, path, *partition_by).parquet(path)
    quoted_columns = (f"`{name.replace('`', '``')}`" for name in df.columns)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*quoted_columns)


def safe_overwrite_writer(
    df: DataFrame, path: str, *partition_by: str
) -> DataFrameWriter:
    """Return an overwrite-mode writer after checking that ``path`` holds no unrelated data."""
    partition_patterns = (f"{column}=*" for column in partition_by)
    ensure_replaceable(df.sparkSession, path, "part-*", *partition_patterns)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.partitionBy(*partition_by)

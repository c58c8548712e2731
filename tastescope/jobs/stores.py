"""Jobs that inspect the tables maintained by merge and streaming jobs."""

from pyspark.sql import DataFrame, SparkSession

from tastescope.sources.keyed_table import KeyedTable
from tastescope.sources.stores import STORE_FACTORIES


def read_store(spark: SparkSession, kind: str, store: str) -> DataFrame:
    """Show or export the current rows of a stored table, such as film_histograms."""
    return _open_table(spark, kind, store).read()


def list_superseded(spark: SparkSession, kind: str, store: str) -> DataFrame:
    """List directories a stored table no longer references, for a retention policy to expire."""
    paths = _open_table(spark, kind, store).superseded_folders()
    return spark.createDataFrame([(path,) for path in paths], "folder string")


def _open_table(spark: SparkSession, kind: str, store: str) -> KeyedTable:
    if kind not in STORE_FACTORIES:
        raise ValueError(
            f"unknown kind of store {kind!r}; choose from {sorted(STORE_FACTORIES)}"
        )
    table = STORE_FACTORIES[kind](spark, store)
    if table.last_commit() < 0:
        raise FileNotFoundError(f"nothing has been stored at {table.path}")
    return table

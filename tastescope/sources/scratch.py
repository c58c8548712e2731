"""Working space in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tastescope.sources.filesystem import make_temporary_folder

LOCAL_FOLDER_SETTING = "spark.tastescope.localFolder"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors.

    It may be unset only in local mode, which falls back to a temporary directory that is deleted
    on application exit. The SparkContext's checkpoint directory is left unchanged.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    if not spark.conf.get(LOCAL_FOLDER_SETTING, None):
        parent = f"file:{tempfile.gettempdir()}"
        spark.conf.set(
            LOCAL_FOLDER_SETTING, make_temporary_folder(spark, parent, "tastescope")
        )
    return spark.conf.get(LOCAL_FOLDER_SETTING)


def new_result_path(spark: SparkSession, name: str) -> str:
    """Return a unique output path in the shared directory, for callers that specify none."""
    return f"{get_shared_folder(spark)}/result-{uuid4().hex}/{name}"


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique path for temporary data that is deleted on application exit."""
    return f"{make_temporary_folder(spark, get_shared_folder(spark), 'work')}/data"


def materialize(rows: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back, using ``schema`` if given.

    Unlike a cache, the table survives executor loss and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_temp_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(schema or rows.schema).parquet(path)

"""Column expressions for ordered arrays and sparse vectors."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def collect_in_order(value: Column | str, order_by: Column | str) -> Column:
    """Collect ``value`` into an array by ascending ``order_by``, regardless of input row order."""
    value = F.col(value) if isinstance(value, str) else value
    return F.sort_array(F.collect_list(F.struct(order_by, value.alias("element"))))[
        "element"
    ]


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build an MLlib sparse vector from ascending ``indices`` and their ``values``.

    Spark SQL has no constructor for sparse vectors, but its JSON reader builds them inside the JVM.
    """
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    schema = StructType([StructField("vector", VectorUDT())])
    return F.from_json(F.to_json(F.struct(vector_struct.alias("vector"))), schema)[
        "vector"
    ]

"""Small literal tables built inside the JVM.

Parameter tables (bin edges, status rows, check results) are a handful of
rows. Building them from literal expressions keeps them out of Python worker
processes, which local collections passed to ``createDataFrame`` would need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _literal(value, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.ArrayType):
        items = [] if value is None else [_literal(v, dtype.elementType) for v in value]
        return F.array(*items).cast(dtype) if value is not None else F.lit(None).cast(dtype)
    return F.lit(value).cast(dtype)


def literal_frame(spark: SparkSession, rows: Sequence[Sequence], schema: T.StructType | str) -> DataFrame:
    """A DataFrame of the given rows and schema, built from literal expressions."""
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    fields = schema.fields
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
    structs = [F.struct(*[_literal(v, f.dataType).alias(f.name) for v, f in zip(row, fields)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))

"""Document collections without a declared schema: typed JSON, as document stores export it.

A number carries its type: ``{"$numberLong": "2"}``, ``{"$numberDouble": "450000.0"}``. A field that a
document lacks is NULL. Columns and types are found from all documents, so no sample can miss a rare field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Type marks of exported values, and the column type of each; of several in one field the last one listed wins.
MARKS = {"$oid": T.StringType(), "$date": T.TimestampType(), "$numberInt": T.IntegerType(), "$numberLong": T.LongType(), "$numberDecimal": T.DecimalType(38, 18), "$numberDouble": T.DoubleType()}


def _marked(field: T.StructField) -> Column:
    """The field's value as it is exported, NULL for NULL."""
    c = F.col(f"`{field.name}`")
    mark = next((m for m, t in reversed(MARKS.items()) if t == field.dataType and m != "$oid"), None)
    return (F.when(c.isNotNull(), F.struct(c.cast("string").alias(mark))) if mark else c).alias(field.name)


def write_documents(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write every row as one JSON document; NULL columns are left out of it."""
    df.select(F.to_json(F.struct(*[_marked(f) for f in df.schema.fields])).alias("value")).write.mode(mode).text(path)


def _typed(c: Column, found: T.DataType) -> Column:
    """A found value without its type marks, also inside objects and lists."""
    if isinstance(found, T.ArrayType):
        return F.transform(c, lambda x: _typed(x, found.elementType))
    if not isinstance(found, T.StructType):
        return c
    names = found.fieldNames()
    if not set(names) <= set(MARKS):
        return F.when(c.isNotNull(), F.struct(*[_typed(c[f.name], f.dataType).alias(f.name) for f in found.fields]))
    kind = next(t for m, t in reversed(MARKS.items()) if m in names)
    return F.coalesce(*[c[n].try_cast(kind) for n in names])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read a collection of JSON documents, one a line, with the columns and types that its documents have.

    A field with whole and broken numbers becomes a double. One that holds text in some documents and anything else in others becomes text.
    """
    raw = spark.read.option("samplingRatio", "1.0").json(path)
    return raw.select(*[_typed(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in raw.schema.fields])

"""Digests of whole rows in which NULL is a value of its own at any depth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType


def _marked(value: Column, kind: DataType) -> Column:
    """``value`` with explicit marks for NULLs and list lengths, which Spark's hash
    functions pass over."""
    parts = [value.isNull().alias("is_null")]
    if isinstance(kind, MapType):
        entry = StructType().add("key", kind.keyType).add("value", kind.valueType)
        value, kind = F.array_sort(F.map_entries(value)), ArrayType(entry)
    if isinstance(kind, ArrayType):
        parts += [F.size(value).alias("size"), F.transform(value, lambda x: _marked(x, kind.elementType)).alias("items")]
    elif isinstance(kind, StructType):
        parts += [_marked(value[field.name], field.dataType).alias(f"f{i}") for i, field in enumerate(kind.fields)]
    else:
        parts.append(value.alias("value"))
    return F.struct(*parts)


def row_hash(schema: StructType, columns: list[str], seed: int = 0) -> Column:
    """A 64-bit hash of the columns' full values: NULL differs from every value,
    timestamps count to the microsecond, lists element by element in order."""
    return F.xxhash64(F.lit(seed), *(_marked(F.col(f"`{c}`"), schema[c].dataType) for c in columns))

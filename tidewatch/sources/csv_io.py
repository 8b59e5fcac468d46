"""Headed CSV export and import that round-trips every value.

NULL is written as an empty field and the empty string as ``""``, so the two
stay distinct (Spark's reader would turn both into NULL, so quoted empty fields
are read as a marker of three control characters and mapped back to ''); quotes are doubled; fields keep their leading and trailing
blanks; multi-line text is quoted and read back with ``multiLine``; timestamps
keep microseconds. Text such as ``NaN``, ``NA`` or ``null`` stays text because
the file is always read with an explicit schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# What a quoted empty field reads as before it is mapped back to ''.
EMPTY_MARKER = "\u0001\u0002\u0003"

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write headed CSV part files (no index column) to a new folder."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV part files written by :func:`write_csv` with an explicit schema."""
    options = {k: v for k, v in CSV_OPTIONS.items() if k != "lineSep"}
    raw = (spark.read.options(**options).option("multiLine", "true").option("mode", "FAILFAST")
           .option("emptyValue", EMPTY_MARKER).schema(schema).csv(path))
    return raw.select(*[
        F.when(F.col(f.name) == EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in schema.fields
    ])

"""CSV that keeps texts exactly as written: spaces, new lines, and null apart from an empty text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CORPUS_SCHEMA = "text string, label int"

# Quoted fields keep spaces and new lines; null is an unquoted empty field and an empty string a quoted one ("").
CSV_WRITE = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false",
             "ignoreTrailingWhiteSpace": "false", "nullValue": "", "emptyValue": '""'}
# On reading, a quoted empty field is first read as a marker and turned back into "".
_EMPTY_MARK = "\u0000"
CSV_READ = {"header": "true", "escape": '"', "multiLine": "true", "encoding": "UTF-8",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "nullValue": "",
            "emptyValue": _EMPTY_MARK}


def restore_empty(df: DataFrame) -> DataFrame:
    """Turn the marker of quoted empty fields back into empty strings."""
    fix = lambda c: F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c)
    return df.select(*[fix(f.name) if f.dataType.simpleString() == "string" else F.col(f.name)
                       for f in df.schema.fields])


def read_corpus(spark: SparkSession, path: str, schema: str = CORPUS_SCHEMA, row_id: str | None = "post_id") -> DataFrame:
    """Read a corpus CSV with a declared schema (no type inference).

    With ``row_id``, rows get an increasing id in file order: multi-line CSV
    files are not split, so each file is read in order by one task.
    """
    df = restore_empty(spark.read.schema(schema).options(**CSV_READ).csv(path))
    if row_id:
        df = df.withColumn(row_id, F.monotonically_increasing_id())
    return df

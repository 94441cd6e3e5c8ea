"""File-level sources and sinks: landing-folder listings and headed CSV files.

CSV options are explicit because Spark's defaults damage data: without ``multiLine`` a quoted
line break splits a record, the writer trims leading and trailing white space unless told not
to, and without a declared schema '01310' reads back as 1310.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV files; text with separators, quotes or line breaks is quoted; null is an
    empty field and empty text is a quoted empty field (the writer's default), so the two
    stay distinct when read back."""
    (df.write.mode("overwrite").options(**CSV_OPTIONS)
     .option("quoteAll", "false").csv(path))


# Quoted empty fields are read as this marker and turned back into empty text, because with
# an empty nullValue Spark would otherwise read both null and empty text as null.
_EMPTY_MARK = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Headed CSV with a declared schema (inference only when none is given). An unquoted
    empty field is null; a quoted empty field is empty text."""
    reader = spark.read.options(**CSV_OPTIONS).option("emptyValue", _EMPTY_MARK)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    df = reader.csv(path)
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c))
                           for c in texts})


def list_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """(file_name, path, length) of the files directly in ``folder`` matching ``glob``.

    A ``binaryFile`` scan that selects only path and length reads no file content; the
    listing itself runs as Spark's parallel file index."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(folder)
             .select("path", "length"))
    base = folder.rstrip("/")
    parent = F.regexp_replace(F.col("path"), "/[^/]*$", "")
    return (files.where(parent.endswith(base.split(":", 1)[-1]))
            .select(F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"), "path",
                    "length"))

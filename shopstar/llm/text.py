"""Word rules and batch helpers shared by the corpus operators.

Texts travel to Python as UTF-8 bytes: lower-casing A-Z and splitting words are then single
C calls, and no text is ever decoded only to be taken apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from shopstar.session import new_run_dir

_UPPER, _LOWER = bytes(range(65, 91)), bytes(range(97, 123))

#: Lower-cases A-Z and nothing else; ``.split()`` then gives words free of \x20 and \x09-\x0D.
LOWER = bytes.maketrans(_UPPER, _LOWER)

#: Also turns every ASCII byte that is no letter or digit into a space, so ``.split()`` gives
#: words of letters, digits and non-ASCII characters.
ALNUM = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in LOWER)


def utf8(column: str) -> F.Column:
    """A text column as UTF-8 bytes, null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Smaller batches of at most ``rows`` rows, to bound what a Python worker holds."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def annotated(docs: DataFrame, text_col: str, added: str,
              make: Callable[[], Callable[[list[bytes]], list[tuple]]],
              rows: int = 500) -> DataFrame:
    """Compute columns from each row's whole text, in Arrow batches.

    ``make`` runs once per task and returns the function that maps texts (null as empty) to one
    tuple of ``added`` values each. The result holds the row itself as the struct ``doc`` beside
    the added columns, so no name of the input can clash with them.
    """
    schema = StructType([StructField("doc", StructType(docs.schema.fields)),
                         *StructType.fromDDL(added).fields])
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        types = to_arrow_schema(schema)
        for batch in slices(batches, rows):
            doc = batch.column(0)
            texts = [t or b"" for t in doc.field(at).cast(pa.binary()).to_pylist()]
            columns = zip(*compute(texts))
            yield pa.RecordBatch.from_arrays(
                [doc, *(pa.array(c, f.type) for c, f in zip(columns, list(types)[1:]))],
                names=types.names)

    return docs.select(F.struct("*").alias("doc")).mapInArrow(run, schema)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a frame to a new folder under the shared folder and read it back.

    Cuts the lineage, so later stages and retries read files instead of repeating the work.
    """
    spark: SparkSession = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

"""Line dedup: drop lines that many documents repeat, keeping each in one of them.

Lines are compared by key: stripped of ASCII white space at both ends, A-Z lower-cased. Keys are
hashed to 64 bits and counted over distinct documents, to which each document sends a key once, however
often it repeats the line. Only the documents' own lists of dropped keys return
to the texts, whose remaining lines keep their order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.text import stored

_SPACE = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lines(text: F.Column) -> F.Column:
    return F.split(F.coalesce(text.cast("string"), F.lit("")), "\n", -1)


def _key_hash(line: F.Column, min_chars: int) -> F.Column:
    """The line's key as a 64-bit hash, null if the key is too short to be judged."""
    key = F.translate(F.btrim(line, F.lit(_SPACE)), _UPPER, _LOWER)
    return F.when(F.char_length(key) >= min_chars, F.xxhash64(key))


def dedup_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop lines whose key has ``min_chars`` characters or more and is in ``min_docs`` documents.

    The document with the largest id among them keeps all its lines. Returns each document as the
    struct ``doc`` with n_lines (before dropping) and kept (array of the remaining lines). A null
    or empty text is one empty line. Rows that share an id count as one document and lose the
    same lines; rows without an id are not counted and keep all lines.
    """
    keys = docs.select(
        F.col(id_col).alias("id"),
        F.explode(F.array_distinct(F.transform(
            _lines(F.col(text_col)), lambda line: _key_hash(line, min_chars)))).alias("key"))
    keys = keys.where("id is not null and key is not null")
    repeated = stored(
        keys.groupBy("key").agg(F.count_distinct("id").alias("n"), F.max("id").alias("keeper"))
        .where(F.col("n") >= min_docs).select("key", "keeper"), "repeated-lines")
    dropped = (keys.join(repeated, "key").where("id <> keeper")
               .groupBy("id").agg(F.collect_set("key").alias("dropped")))
    whole = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"))
    lines = _lines(F.col(f"doc.`{text_col}`"))
    kept = F.when(F.col("dropped").isNull(), lines).otherwise(F.filter(
        lines, lambda line: ~F.coalesce(
            F.array_contains("dropped", _key_hash(line, min_chars)), F.lit(False))))
    return whole.join(dropped, "id", "left").select(
        "doc", F.size(lines).cast("long").alias("n_lines"), kept.alias("kept"))


def line_dedup_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: lines, lines dropped as repeated elsewhere, and a digest of what remains."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return dedup_lines(docs).select(
        "doc.doc_id", "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_dropped"),
        F.sha2(F.array_join("kept", "\n").cast("binary"), 256).alias("kept_sha256"))


LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, u.pos, u.line,
           translate(trim(u.line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS l FROM documents),
         LATERAL (SELECT unnest(l) AS line, generate_subscripts(l, 1) AS pos) u
), repeated AS (
    SELECT key, max(doc_id) AS keeper FROM lines WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3
), judged AS (
    SELECT l.*, r.key IS NOT NULL AND l.doc_id <> r.keeper AS lost
    FROM lines l LEFT JOIN repeated r USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (lost) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (NOT lost), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

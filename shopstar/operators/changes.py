"""What changed between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def changed_rows(before: DataFrame, after: DataFrame, key: list[str]) -> DataFrame:
    """Rows to insert, delete or change to turn ``before`` into ``after``, by their ``key``.

    Returns the key, ``change`` ('inserted', 'deleted' or 'changed') and ``changed_columns``, the names of
    differing columns in table order, joined by commas (null unless changed). Null equals null. Both versions
    need the same columns and unique keys. They meet in one join by key, for which texts outside the key, such
    as ids of other tables, are shipped as 64-bit hashes.
    """
    columns = [c for c in before.columns if c not in key]

    def version(rows: DataFrame, name: str) -> DataFrame:
        texts = {f.name for f in rows.schema.fields if isinstance(f.dataType, StringType)}
        values = [F.when(F.col(c).isNotNull(), F.xxhash64(c)).alias(c) if c in texts else F.col(c) for c in columns]
        return rows.select(F.struct(*key).alias("key"), F.struct(*values).alias(name))

    old, new = F.col("old"), F.col("new")
    names = F.concat_ws(",", *(F.when(~old[c].eqNullSafe(new[c]), F.lit(c)) for c in columns))
    change = F.when(old.isNull(), "inserted").when(new.isNull(), "deleted").when(names != "", "changed")
    return (version(before, "old").join(version(after, "new"), "key", "full")
            .select("key.*", change.alias("change"), F.when(change == "changed", names).alias("changed_columns"))
            .where("change is not null"))

"""Line dedup by hand-worked rows and by SQL on the same tables."""

from __future__ import annotations

import duckdb

from shopstar.llm.lines import LINE_DEDUP_SQL, dedup_lines, line_dedup_report
from tests.llm.support import docs, rows

LONG = "this line is long enough to count"


def kept(df):
    return rows(df, "doc.doc_id", "n_lines", "kept")


def test_repeated_lines_stay_in_the_largest_document_only(spark):
    source = docs(spark, [f"a\n{LONG}\nb", f"  {LONG.upper()}\t\n{LONG}", f"{LONG}\nshort",
                          "short\n\nshort", "short", None, ""])
    assert kept(dedup_lines(source)) == [
        (0, 3, ["a", "b"]), (1, 2, []), (2, 2, [LONG, "short"]), (3, 3, ["short", "", "short"]),
        (4, 1, ["short"]), (5, 1, [""]), (6, 1, [""])]


def test_a_line_repeated_in_two_documents_stays(spark):
    source = docs(spark, [f"{LONG}\n{LONG}\n{LONG}", LONG])
    assert kept(dedup_lines(source)) == [(0, 3, [LONG] * 3), (1, 1, [LONG])]


def test_repeated_and_missing_ids_and_empty_tables(spark):
    source = docs(spark, [(1, LONG), (1, LONG), (2, LONG), (None, LONG)])
    assert [k for _, _, k in kept(dedup_lines(source))] == [[LONG]] * 4  # two documents only
    more = source.union(docs(spark, [(3, LONG)]))
    assert kept(dedup_lines(more)) == [(1, 1, []), (1, 1, []), (2, 1, []), (3, 1, [LONG]),
                                       (None, 1, [LONG])]
    assert dedup_lines(source.where("doc_id > 9")).count() == 0


def test_report_equals_sql(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{sf001}/documents.parquet'")
    want = sorted(con.execute(LINE_DEDUP_SQL).fetchall(), key=repr)
    assert rows(line_dedup_report(spark, sf001), "*") == want

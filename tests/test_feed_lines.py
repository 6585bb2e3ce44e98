"""Line labels and report fields on hand-built edge lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skyfeed.operators import feed as feed_ops
from skyfeed.plans.feed import LABELLED_LINES_SQL, REPORTS_SQL
from tests.oracle import assert_rows

# Made-up feed lines for the test; the leading comma makes token 0 empty.
BASE = (',"f1":["X",-33.3930,-70.7858,0,35000,450,"0","X","A320","CC-AAA",1000,'
        '"SCL","LIM",0]')


def _line(**swap):
    line = BASE
    for old, new in swap.items():
        line = line.replace(old.replace("_", "-"), new)
    return line


CASES = [
    # (line, line_no, status, expected report fields or None)
    (BASE, 1, "ok", ("CC-AAA", "-33.3930", "-70.7858", "35000", "450", "A320", "SCL", "LIM")),
    (BASE.replace('"A320"', '""'), 1, "missing", None),
    (BASE.replace('"CC-AAA"', '""'), 1, "missing", None),
    (BASE.replace('"SCL"', '""'), 1, "missing", None),
    (BASE.replace('"LIM"', '""'), 1, "missing", None),
    ('{"meta":1', 1, "envelope", None),
    ("});", 1, "envelope", None),
    ("", 1, "malformed", None),
    (',"short":[1,2]', 1, "malformed", None),
    (BASE.split('"SCL"')[0] + '"SCL"]', 1, "malformed", None),
    (BASE.replace('"A320"', "null"), 1, "ok",
     ("CC-AAA", "-33.3930", "-70.7858", "35000", "450", "ul", "SCL", "LIM")),
    (BASE.replace('"A320"', '"A3 20"'), 1, "ok",
     ("0", "-33.3930", "-70.7858", "35000", "450", "A", "00", "SCL")),
    (BASE.replace("-33.3930", '""'), 1, "ok",
     ("CC-AAA", '""', "-70.7858", "35000", "450", "A320", "SCL", "LIM")),
    (BASE.replace('"LIM"', '"L M"'), 1, "ok",
     ("CC-AAA", "-33.3930", "-70.7858", "35000", "450", "A320", "SCL", "")),
    (BASE[1:], 1, "malformed", None),
    (BASE, 0, "header", None),
    # A non-ASCII letter and a carriage return act as separators.
    (BASE.replace('"CC-AAA"', '"CC-ÄAA"'), 1, "ok",
     ("CC", "-33.3930", "-70.7858", "35000", "450", "A320", "00", "SCL")),
    (BASE + "\r", 1, "ok", ("CC-AAA", "-33.3930", "-70.7858", "35000", "450", "A320", "SCL",
                             "LIM")),
    ("}" + BASE, 1, "envelope", None),
    (" " + BASE, 1, "ok", ("CC-AAA", "-33.3930", "-70.7858", "35000", "450", "A320", "SCL",
                           "LIM")),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(7, i + 1 if no else 0, 1000 + i, line) for i, (line, no, _, _) in enumerate(CASES)]
    # The header case sits at line 0 of its own poll so the others keep line > 0.
    rows = [(p if no else 8, n, a, l) for (p, n, a, l), (_, no, _, _) in zip(rows, CASES)]
    return spark.createDataFrame(rows, "poll_id bigint, line_no bigint, arrival_ms bigint, "
                                       "line string")


def test_statuses(lines):
    got = {r.arrival_ms: r.status for r in feed_ops.label_lines(lines).collect()}
    for i, (_, _, status, _) in enumerate(CASES):
        assert got[1000 + i] == status, (i, CASES[i][0])


def test_report_fields(lines):
    got = {r.arrival_ms: tuple(r)[3:] for r in feed_ops.extract_reports(lines).collect()}
    for i, (_, _, status, fields) in enumerate(CASES):
        if status == "ok":
            assert got[1000 + i] == fields, (i, CASES[i][0])
        else:
            assert 1000 + i not in got


def test_copies_become_one_report(lines):
    doubled = lines.unionAll(lines)
    assert feed_ops.extract_reports(doubled).count() == feed_ops.extract_reports(lines).count()
    assert feed_ops.label_lines(doubled).count() == 2 * lines.count()


def test_reports_and_rejects_partition_the_lines(lines):
    doubled = lines.unionAll(lines)
    ok = feed_ops.extract_reports(doubled).select("poll_id", "line_no")
    bad = feed_ops.rejected_lines(doubled).select("poll_id", "line_no")
    assert ok.count() + bad.count() == lines.count()
    assert ok.intersect(bad).count() == 0


def test_same_as_duckdb_on_edge_lines(spark, lines, tmp_path):
    import duckdb
    pdf = lines.toPandas()
    con = duckdb.connect()
    con.register("feed_lines", pdf)
    want = con.sql(f"SELECT poll_id, line_no, arrival_ms, status FROM ({LABELLED_LINES_SQL})")
    assert_rows([tuple(r) for r in feed_ops.label_lines(lines).collect()], want.fetchall())
    want = con.sql(REPORTS_SQL).fetchall()
    assert_rows([tuple(r) for r in feed_ops.extract_reports(lines).collect()], want)


def test_tokens_split_once_per_line(lines):
    plan = feed_ops.extract_reports(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("split(") == 1

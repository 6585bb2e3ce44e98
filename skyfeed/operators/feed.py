"""Validation of landed feed lines and extraction of position reports.

A data line of the feed is a fragment of a JSON-like object; it is not parsed
as JSON but split into tokens on every run of characters other than
``a-z A-Z 0-9 " . -`` (see ``skyfeed.functions.text``).  Fields are then taken
by position.  Each line gets one status, tested in this order:

* ``header``    - line 0 of its snapshot, whatever it holds;
* ``envelope``  - the first character is ``{`` or ``}`` (no trimming);
* ``malformed`` - a required token (model, key, origin, destination) is absent
  or at most one character long;
* ``missing``   - a required token is the two characters ``""``;
* ``ok``        - everything else; only these lines become reports.

A bad line never stops a job: it is labelled and kept aside.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfeed.functions.text import feed_tokens, unquote

# Token positions (0-based) of the report fields in a data line.
LATITUDE_TOKEN = 3
LONGITUDE_TOKEN = 4
ALTITUDE_TOKEN = 6
SPEED_TOKEN = 7
MODEL_TOKEN = 10
KEY_TOKEN = 11
ORIGIN_TOKEN = 13
DESTINATION_TOKEN = 14
REQUIRED_TOKENS = (MODEL_TOKEN, KEY_TOKEN, ORIGIN_TOKEN, DESTINATION_TOKEN)

STATUSES = ("header", "envelope", "malformed", "missing", "ok")
ORDERING = ("poll_id", "line_no", "arrival_ms")
REPORT_FIELDS = ("key", "latitude", "longitude", "altitude", "speed",
                 "aircraft_model", "origin", "destination")


def status_of(line_no: Column, line: Column, tokens: Column) -> Column:
    """The status label of a line (one of ``STATUSES``)."""
    required = [F.get(tokens, i) for i in REQUIRED_TOKENS]
    malformed = reduce(lambda a, b: a | b,
                       [t.isNull() | (F.length(t) <= 1) for t in required])
    missing = reduce(lambda a, b: a | b, [F.coalesce(t == F.lit('""'), F.lit(False))
                                          for t in required])
    return (F.when(line_no == 0, F.lit("header"))
             .when(F.substring(line, 1, 1).isin("{", "}"), F.lit("envelope"))
             .when(malformed, F.lit("malformed"))
             .when(missing, F.lit("missing"))
             .otherwise(F.lit("ok")))


def report_columns(tokens: Column) -> list[Column]:
    """The eight report fields as text, taken by token position."""
    return [
        unquote(F.get(tokens, KEY_TOKEN)).alias("key"),
        F.get(tokens, LATITUDE_TOKEN).alias("latitude"),
        F.get(tokens, LONGITUDE_TOKEN).alias("longitude"),
        F.get(tokens, ALTITUDE_TOKEN).alias("altitude"),
        F.get(tokens, SPEED_TOKEN).alias("speed"),
        unquote(F.get(tokens, MODEL_TOKEN)).alias("aircraft_model"),
        unquote(F.get(tokens, ORIGIN_TOKEN)).alias("origin"),
        unquote(F.get(tokens, DESTINATION_TOKEN)).alias("destination"),
    ]


def tokenized(lines: DataFrame) -> DataFrame:
    """Lines with their token array as ``_tok``, split once per line.

    The status test reads a dozen tokens.  A plain column alias would be
    inlined into every filter pushed below it, running the regex split once
    per token read; the output of a generator is not inlined, so exploding a
    one-element array keeps it to one split per line."""
    return lines.select("*", F.explode(F.array(feed_tokens(F.col("line")))).alias("_tok"))


def label_lines(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Every line with its status; repeated rows stay repeated.

    Columns: poll_id, line_no, arrival_ms, status (and line when asked)."""
    tokens = F.col("_tok")
    cols = [F.col(c) for c in ORDERING]
    cols.append(status_of(F.col("line_no"), F.col("line"), tokens).alias("status"))
    if keep_line:
        cols.append(F.col("line"))
    return tokenized(lines).select(*cols)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (poll_id, line_no): rows equal in both are copies."""
    return lines.dropDuplicates(["poll_id", "line_no"])


def labelled_distinct_lines(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Distinct lines with their status.  Copies are dropped after labelling
    and projection, so the shuffle carries labels rather than raw text."""
    return distinct_lines(label_lines(lines, keep_line))


def extract_reports_all(lines: DataFrame) -> DataFrame:
    """Position reports of the ok lines, copies kept (narrow; no shuffle).

    Suited to streaming inputs, where copies are removed by stateful
    de-duplication downstream."""
    tokens = F.col("_tok")
    status = status_of(F.col("line_no"), F.col("line"), tokens)
    return (tokenized(lines).where(status == F.lit("ok"))
                            .select(*[F.col(c) for c in ORDERING], *report_columns(tokens)))


def extract_reports(lines: DataFrame) -> DataFrame:
    """One position report per distinct ok (poll_id, line_no).

    Columns: poll_id, line_no, arrival_ms, key, latitude, longitude, altitude,
    speed, aircraft_model, origin, destination (all fields as text)."""
    return extract_reports_all(lines).dropDuplicates(["poll_id", "line_no"])


def rejected_lines(lines: DataFrame) -> DataFrame:
    """The quarantine: every distinct line that yields no report, with its
    status and raw text (no trimming)."""
    labelled = label_lines(lines, keep_line=True)
    return (labelled.where(F.col("status") != F.lit("ok"))
                    .dropDuplicates(["poll_id", "line_no"])
                    .select(*ORDERING, "status", "line"))

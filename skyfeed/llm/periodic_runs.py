"""Periodic runs: stretches of a text in which a group of words repeats.

A run is a stretch of consecutive words with smallest period q (words q apart are
equal) that holds ``SHORTEST`` words and two periods at least, and that no
neighbouring word extends.

Every word of a run occurs in it twice or more.  So a text is cut at words that
occur once, and the segments between them again at words that occur once there,
until nothing changes.  Most texts are gone by then.  The segments left are
compared with themselves at every lag.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfeed.llm.text import mix, ragged, slices, span_hashes, text_bytes, word_spans

#: Words that a run has at least.
SHORTEST = 12
#: Places compared at a time.
_CHUNK = 1_000_000
_FACTOR = 0x9E3779B97F4A7C15


def frequent_segments(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that may be in runs, and the segment of each.  Text k
    has the words from ``first[k]`` to ``first[k + 1]``."""
    at = np.arange(len(words))
    segment = np.repeat(np.arange(len(first) - 1), np.diff(first))
    words = np.unique(words, return_inverse=True)[1]
    while len(at):
        _, kind, count = np.unique(segment * (words.max() + 1) + words[at],
                                   return_inverse=True, return_counts=True)
        often = count[kind] > 1
        left, old = at[often], segment[often]
        new = np.ones(len(left), bool)
        new[1:] = (np.diff(left) > 1) | (old[1:] != old[:-1])
        label = np.cumsum(new) - 1
        long = np.bincount(label, minlength=1)[label] >= SHORTEST if len(label) else new
        same = long.sum() == len(at)
        at, segment = left[long], label[long]
        if same:
            break
    return at, segment


def _stretches(equal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all stretches of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], equal, [False])).astype(np.int8)))
    return edges[::2], edges[1::2]


def lag_scan(words: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs of one segment.

    At a lag q below ``SHORTEST`` all words are compared.  At a larger one a run has q
    matches in a row, so six in a row follow one of the places that are half a lag
    apart.  Only such places are compared, and matches are extended to both sides by
    halving, with hashes of word sequences."""
    n = len(words)
    found = [np.zeros((0, 3), np.int64)]
    for lag in range(1, min(SHORTEST - 1, n // 2) + 1):
        start, end = _stretches(words[:-lag] == words[lag:])
        found.append(np.stack((start, end + lag, np.full(len(start), lag)), axis=1))
    if n >= 2 * SHORTEST:
        power = np.full(n + 1, _FACTOR, np.uint64)
        power[0] = 1
        power = np.cumprod(power, dtype=np.uint64)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(mix(words.astype(np.uint64)) * power[:n], out=sums[1:], dtype=np.uint64)

        def equal(a: np.ndarray, b: np.ndarray, lag: np.ndarray) -> np.ndarray:
            return (sums[b] - sums[a]) * power[lag] == sums[b + lag] - sums[a + lag]

        lags = np.arange(SHORTEST, n // 2 + 1)
        places = (n - lags - 6) // (lags // 2) + 1
        part = np.cumsum(places) // _CHUNK
        for k in range(int(part[-1]) + 1):
            q, m = lags[part == k], places[part == k]
            lag = np.repeat(q, m)
            at = ragged(np.zeros(len(q), np.int64), m) * (lag // 2)
            hit = equal(at, at + 6, lag)
            at, lag = at[hit], lag[hit]
            ahead, behind = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
            for bit in range(n.bit_length() - 1, -1, -1):
                more = ahead + (1 << bit)
                fits = at + more + lag <= n
                ahead = np.where(fits & equal(at, np.where(fits, at + more, at), lag), more, ahead)
                more = behind + (1 << bit)
                fits = more <= at
                behind = np.where(fits & equal(np.where(fits, at - more, at), at, lag), more, behind)
            found.append(np.unique(np.stack((at - behind, at + ahead + lag, lag), axis=1), axis=0))
    runs = np.concatenate(found)
    length = runs[:, 1] - runs[:, 0]
    runs = runs[length >= np.maximum(SHORTEST, 2 * runs[:, 2])]
    # A run is found at multiples of its period too, with the same ends.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    least = np.ones(len(runs), bool)
    least[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[least]
    return np.stack((runs[:, 0], runs[:, 1] - runs[:, 0], runs[:, 2]), axis=1)


def find_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add to every row ``n_words``, ``runs`` (an array of start, length and period in
    words, by start and then period) and ``collapsed``: the text with one period left
    of every run, its words joined by single spaces.

    Words are parted by ASCII white space and compared letter by letter.  A null, empty
    or blank text has no runs and an empty ``collapsed``.  Repeated rows all stay, and
    columns of these three names are replaced.  A text is worked on whole, in memory
    that grows in proportion to it."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            data, offsets = text_bytes(batch.column(text_col))
            starts, ends, first = word_spans(data, offsets)
            words = span_hashes(data, starts, ends)
            at, segment = frequent_segments(words, first)
            found = [np.zeros((0, 3), np.int64)]
            edges = np.flatnonzero(np.diff(segment, prepend=-1, append=-1)) if len(at) else []
            for a, b in zip(edges[:-1], edges[1:]):
                found.append(lag_scan(words[at[a:b]]) + (at[a], 0, 0))
            runs = np.concatenate(found)
            runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
            depth = np.zeros(len(words) + 1, np.int64)
            np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
            np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(depth)[:-1] == 0
            doc = np.searchsorted(first, runs[:, 0], "right") - 1
            bounds = np.searchsorted(doc, np.arange(len(first)))
            sizes = ends[kept] - starts[kept] + 1
            letters = np.append(data, np.uint8(32))[ragged(starts[kept], sizes)]
            word_ends = np.cumsum(sizes)
            letters[word_ends - 1] = 32
            text_ends = np.concatenate(([0], word_ends))[
                np.concatenate(([0], np.cumsum(kept)))[first]]
            solid = np.ones(len(letters), bool)
            solid[text_ends[1:][np.diff(text_ends) > 0] - 1] = False  # no space after the last word
            text_ends = np.concatenate(([0], np.cumsum(solid)))[text_ends]
            columns = {name: batch.column(name) for name in batch.schema.names}
            columns |= {
                "n_words": pa.array(np.diff(first)),
                "runs": pa.ListArray.from_arrays(
                    pa.array(bounds.astype(np.int32)), pa.StructArray.from_arrays(
                        [pa.array(runs[:, 0] - first[doc]), pa.array(runs[:, 1]), pa.array(runs[:, 2])],
                        ["start", "length", "period"])),
                "collapsed": pa.LargeStringArray.from_buffers(
                    len(first) - 1, pa.py_buffer(text_ends.astype(np.int64)),
                    pa.py_buffer(letters[solid])).cast(pa.string())}
            yield pa.RecordBatch.from_pydict(columns)

    added = ["n_words", "runs", "collapsed"]
    kept = docs.select(*[c for c in docs.columns if c not in added])
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema]
    return kept.mapInArrow(find, ", ".join([
        *fields, "n_words bigint", "runs array<struct<start: bigint, length: bigint, period: bigint>>",
        "collapsed string"]))


def run_digests(found: DataFrame) -> DataFrame:
    """For rows of ``find_runs``: doc_id, n_runs, the longest run (of equal ones the
    first, then that of least period; nulls without runs) with its exponent in
    thousandths, and SHA-256 digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("less"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("longest.back")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.less")).alias("period"),
        F.expr("1000 * longest.length DIV -longest.less").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")),
               256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"), "n_words")

"""Document quality learned from preferences between documents.

A Bradley-Terry model: the chance that one document is preferred to another is
the logistic function of the difference of their scores, and a score is linear
in features of the text.  The weights minimise the logistic loss over pairs of
a good and a bad document; a quantile of the scores gives the threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfeed.llm.tables import written
from skyfeed.llm.text import SPACE, mix, slices, span_hashes, text_bytes, word_spans

#: Bytes counted together: letters, digits, single marks and groups of marks.
_GROUPS = [range(97, 123), range(65, 91), range(48, 58), b"!", b"|", b"#*$%&", b"<>", b".", b",",
           b"?", b"-_", b"\"'`", b":;/@", b"()[]{}", b"\n", b"\t\r\x0b\x0c", range(192, 256)]
_GROUP_OF = np.full(256, len(_GROUPS), np.int64)
for _k, _members in enumerate(_GROUPS):
    _GROUP_OF[list(_members)] = _k
N_FEATURES = len(_GROUPS) + 6

#: A score from here on is a prediction of good quality.
CUT = 0.3
#: Rows of the commoner kind that are compared together, and how many of the other kind each meets.
GROUP_ROWS, PARTNERS = 1000, 20


def features(column: pa.Array) -> np.ndarray:
    """One row of features for each text: how often each group of bytes occurs
    in a word, word lengths, and how many words, word pairs and lines repeat."""
    data, offsets = text_bytes(column)
    n = len(offsets) - 1
    owner = np.repeat(np.arange(n), np.diff(offsets))
    width = len(_GROUPS) + 1
    counts = np.bincount(owner * width + _GROUP_OF[data], minlength=n * width).reshape(n, width)
    starts, ends, first = word_spans(data, offsets)
    words = np.diff(first)
    some = np.maximum(words, 1)
    of_word = np.repeat(np.arange(n), words)
    hashes = span_hashes(data, starts, ends, fold_case=True)
    salt = mix(of_word.astype(np.uint64) + np.uint64(1))
    pairs = hashes[1:] * np.uint64(31) + hashes[:-1]
    inside = of_word[1:] == of_word[:-1]

    def distinct(keys: np.ndarray, of: np.ndarray) -> np.ndarray:
        _, at = np.unique(keys, return_index=True)
        return np.bincount(of[at], minlength=n)

    # Lines as spans between line feeds, blank ones left out.
    cut = np.concatenate((offsets, np.flatnonzero(data == 10), np.flatnonzero(data == 10) + 1))
    cut = np.unique(cut)
    a, b = cut[:-1], cut[1:]
    solid = np.concatenate(([0], np.cumsum(~SPACE[data])))
    line = solid[b] > solid[a]
    a, b = a[line], b[line]
    of_line = np.searchsorted(offsets, a, "right") - 1
    lines = np.bincount(of_line, minlength=n)
    line_keys = span_hashes(data, a, b) + mix(of_line.astype(np.uint64) + np.uint64(1))
    made = np.column_stack([
        np.sqrt(counts[:, :-1] / some[:, None]),
        np.log1p(words), np.bincount(of_word, ends - starts, n) / some / 10,
        1 - distinct(hashes + salt, of_word) / some,
        1 - (distinct((pairs + salt[1:])[inside], of_word[1:][inside]) + 1) / np.maximum(some, 2),
        1 - distinct(line_keys, of_line) / np.maximum(lines, 1),
        words == 0])
    return made.astype(np.float64)


@dataclass(frozen=True)
class Ranking:
    """Weights over standardised features and the score that divides good from
    bad documents."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def strength(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.mean) / self.scale, -8, 8) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1, at the threshold `CUT`."""
        at_cut = np.log(CUT / (1 - CUT))
        odds = np.clip(self.strength(rows) - self.threshold + at_cut, -500, 500)
        return 1 / (1 + np.exp(-odds))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, N_FEATURES)


def _summed(rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum of ``measure`` over all batches of ``rows``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [measure(batch) for batch in batches if batch.num_rows]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array([np.sum(found, axis=0)])], ["total"])

    return np.sum([r.total for r in rows.mapInArrow(add, "total array<double>").collect()], axis=0)


def _matched(rows: DataFrame, counts: dict[bool, int]) -> DataFrame:
    """Small groups with about as many good rows as bad ones: ``good`` and ``bad`` hold
    their features.  Every row is in a group, and rows of the rarer kind are in several."""
    rare = min(counts, key=counts.__getitem__)
    most = max(counts.values())
    times = F.when(F.col("good") == rare, most // counts[rare]).otherwise(1)

    def gather(group: pa.Table) -> pa.Table:
        group = group.sort_by([("label_id", "ascending"), ("copy", "ascending")])
        good = group.column("good")
        return pa.table({name: pa.array([group.filter(kind).column("features").combine_chunks()
                                         .flatten().to_numpy(zero_copy_only=False)])
                         for name, kind in (("good", good), ("bad", pc.invert(good)))})

    group = F.pmod(F.xxhash64("label_id", "copy"), F.lit(most // GROUP_ROWS + 1))
    return (rows.withColumn("copy", F.explode(F.sequence(F.lit(1), times))).groupBy(group)
            .applyInArrow(gather, "good array<double>, bad array<double>"))


def fit_ranking(rows: DataFrame, penalty: float = 1e-3) -> Ranking:
    """Fit weights to ``rows`` (label_id, good, features) by Newton steps; each row is
    compared with `PARTNERS` rows of the other kind.  The threshold is the quantile of all
    scores at the share of bad rows.  With rows of one kind only, every document gets that
    kind's side."""
    counts = {r.good: r.n for r in rows.groupBy("good").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(counts) < 2:
        return Ranking(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES),
                       1.0 if False in counts else -1.0)
    n = sum(counts.values())

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        made = _matrix(batch.column("features"))
        return np.concatenate((made.sum(0), (made ** 2).sum(0)))

    mean, square = _summed(rows, moments).reshape(2, -1) / n
    scale = np.sqrt(np.maximum(square - mean ** 2, 0)) + 1e-3
    groups = written(_matched(rows, counts), "quality_pairs")
    weights = np.zeros(N_FEATURES)

    def losses(batch: pa.RecordBatch) -> np.ndarray:
        """Number of pairs, slope and curvature of their loss."""
        total = np.zeros(1 + N_FEATURES + N_FEATURES ** 2)
        for k in range(batch.num_rows):
            good, bad = (np.clip((_matrix(batch.column(c).slice(k, 1)) - mean) / scale, -8, 8)
                         for c in ("good", "bad"))
            if not len(good) or not len(bad):
                continue
            row = np.arange(max(len(good), len(bad)))
            for shift in range(PARTNERS):
                difference = good[row % len(good)] - bad[(row + shift) % len(bad)]
                wrong = 1 / (1 + np.exp(np.clip(difference @ weights, -500, 500)))
                curve = (difference * (wrong * (1 - wrong))[:, None]).T @ difference
                total += np.concatenate(([len(row)], difference.T @ wrong, curve.ravel()))
        return total

    for _ in range(50):
        total = _summed(groups, losses)
        slope, curve = total[1:N_FEATURES + 1] / total[0], total[N_FEATURES + 1:] / total[0]
        step = np.linalg.solve(curve.reshape(N_FEATURES, -1) + penalty * np.eye(N_FEATURES),
                               slope - penalty * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-8:
            break
    unset = Ranking(mean, scale, weights, 0.0)
    place = counts[False] / n * (n - 1)
    ends = [_strength_at(rows, unset, int(rank)) for rank in {np.floor(place), np.ceil(place)}]
    return Ranking(mean, scale, weights, float(np.mean(ends)))


def _strength_at(rows: DataFrame, ranking: Ranking, rank: int) -> float:
    """The strength of the row that has ``rank`` weaker ones, to nine digits: the interval
    that holds it is cut into a thousand parts three times."""
    high = 8 * float(np.abs(ranking.weights).sum()) + 1e-6
    low = -high
    for _ in range(3):
        edges = np.linspace(low, high, 1001)

        def weaker(batch: pa.RecordBatch) -> np.ndarray:
            strength = np.sort(ranking.strength(_matrix(batch.column("features"))))
            return np.searchsorted(strength, edges, "right").astype(np.float64)

        at = max(int(np.searchsorted(_summed(rows, weaker), rank + 1)), 1)
        low, high = edges[at - 1], edges[min(at, 1000)]
    return (low + high) / 2


def held_out(id_col: str) -> F.Column:
    """Documents that never teach the model."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def learn_ranking(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality") -> Ranking:
    """Learn from all labelled documents that are not held out."""
    known = (labels.select(F.col(id_col).cast("bigint").alias("label_id"),
                           F.col(label_col).cast("int").alias("label"))
             .where(F.col("label").isin(0, 1)).select("label_id", (F.col("label") == 1).alias("good")))
    texts = docs.select(F.col(id_col).cast("bigint").alias("label_id"),
                        F.col(text_col).cast("string").alias("text")).where(~held_out("label_id"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            made = features(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("label_id"), pa.array(list(made), pa.list_(pa.float64()))],
                ["label_id", "features"])

    # Features are joined to the labels, not texts: they are much smaller.
    measured = texts.mapInArrow(measure, "label_id bigint, features array<double>")
    return fit_ranking(written(measured.join(known, "label_id"), "quality_features"))


def score_documents(docs: DataFrame, ranking: Ranking, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 from `CUT`
    on) to documents.  Null and empty texts are scored like any text.  Own
    columns stay, except ones with these names, which are replaced."""
    docs = docs.select(*[F.col(c) for c in docs.columns if c not in ("score", "predicted")])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            score = ranking.score(features(batch.column(text_col)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(score), pa.array((score >= CUT).astype(np.int32))],
                [*batch.schema.names, "score", "predicted"])

    schema = T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType()),
                           T.StructField("predicted", T.IntegerType())])
    return docs.mapInArrow(judge, schema)

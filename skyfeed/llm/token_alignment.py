"""Alignment of the tokens of two tokenizers over the same texts.

Every token covers an interval of bytes.  All tokens of both sides are sorted by
start, and the running maximum of their ends is taken: where a start reaches it, no
token lies across, and a new group begins.  Within a group, tokens whose intervals
overlap are linked.

How often two ids are linked is counted over all texts.  Documents are worked on in
blocks: a block sends each of its id pairs once, and gets the pair's count back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfeed.llm.bpe import BpeEncoder, token_bytes
from skyfeed.llm.piece_encoding import PieceEncoder
from skyfeed.llm.tables import setting, written
from skyfeed.llm.text import ragged, slices, text_bytes

#: Bytes of text of a block, which is aligned at once, and of the batches sent to a worker.
BLOCK_BYTES, BATCH_BYTES = 1_000_000, "16m"
#: A block is a large row.  By default the writer looks at the memory that its rows take
#: only after a hundred of them.  Readers hold as many rows at once as were written together.
WRITE_SOON = {"parquet.block.size": str(8 << 20), "parquet.block.size.row.check.min": "1",
              "parquet.block.size.row.check.max": "4", "parquet.page.size.row.check.min": "1"}


@dataclass
class Side:
    """Tokens of one tokenizer for texts one after another."""

    ids: np.ndarray
    bounds: np.ndarray  # of each text in ids
    sizes: np.ndarray   # bytes of each token

    def of(self, texts: np.ndarray) -> Side:
        """Only the tokens of the marked texts; the others keep none."""
        counts = np.diff(self.bounds)
        kept = np.repeat(texts, counts)
        return Side(self.ids[kept], np.concatenate(([0], np.cumsum(counts * texts))), self.sizes[kept])

    def text_sizes(self) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(self.sizes)))[self.bounds])


@dataclass
class Groups:
    """Group numbers of the tokens of both sides, and the linked tokens."""

    a: np.ndarray
    b: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray


def coalesce(sizes_a: np.ndarray, sizes_b: np.ndarray) -> Groups:
    """Group and link the tokens of two sides that cover the same bytes without gaps."""
    ends_a, ends_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
    starts = np.concatenate((ends_a - sizes_a, ends_b - sizes_b))
    side = np.repeat((0, 1), (len(sizes_a), len(sizes_b)))
    order = np.lexsort((side, starts))
    reach = np.maximum.accumulate(np.concatenate((ends_a, ends_b))[order])
    new = np.zeros(len(order), bool)
    new[1:] = starts[order][1:] >= reach[:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(new)
    low = np.searchsorted(ends_b, ends_a - sizes_a, "right")
    high = np.searchsorted(ends_b - sizes_b, ends_a, "left")
    return Groups(group[:len(sizes_a)], group[len(sizes_a):],
                  np.repeat(np.arange(len(sizes_a)), high - low), ragged(low, high - low))


class Aligner:
    """Aligns Arrow string columns; one instance lives in each worker."""

    _loaded: dict[tuple[str, str], Aligner] = {}

    @classmethod
    def of(cls, path_a: str, path_b: str) -> Aligner:
        if (path_a, path_b) not in cls._loaded:
            cls._loaded[path_a, path_b] = cls(path_a, path_b)
        return cls._loaded[path_a, path_b]

    def __init__(self, path_a: str, path_b: str):
        self.encoder_a, self.encoder_b = BpeEncoder.of(path_a, plain=True), PieceEncoder.of(path_b)
        raw = token_bytes(path_a)
        self.raw_size = np.array([len(r) for r in raw])
        self.raw_at = np.cumsum(self.raw_size) - self.raw_size
        self.raw = np.frombuffer(b"".join(raw), np.uint8)
        most = max(len(raw), len(self.encoder_b.raw_size))
        digits = np.array([str(i).ljust(8) for i in range(most)], "S8")
        self.digits = digits.view(np.uint8).reshape(-1, 8)
        self.n_digits = np.char.str_len(np.char.strip(digits))

    def sides(self, column: pa.Array) -> tuple[Side, Side]:
        """Tokens of both sides for a space and each text.  A text that is null or
        empty, or that either side's tokens do not spell, has none."""
        column = pc.fill_null(column.cast(pa.string()), "")
        spaced = pc.binary_join_element_wise(pa.scalar(" "), column, pa.scalar(""))
        ids_a, bounds_a = self.encoder_a.encode(spaced)
        ids_b, bounds_b = self.encoder_b.encode(column)
        tables = ((self.raw, self.raw_at, self.raw_size),
                  (self.encoder_b.raw, self.encoder_b.raw_at, self.encoder_b.raw_size))
        sides = (Side(ids_a.astype(np.int64), bounds_a, self.raw_size[ids_a]),
                 Side(ids_b, bounds_b, self.encoder_b.raw_size[ids_b]))
        data, offsets = text_bytes(spaced)
        sizes = np.diff(offsets)
        good = sizes > 1
        for side in sides:
            good &= side.text_sizes() == sizes
        want = data[np.repeat(good, sizes)]
        owner = np.repeat(np.flatnonzero(good), sizes[good])
        for side, (raw, at, size) in zip(sides, tables):
            ids = side.of(good).ids
            wrong = raw[ragged(at[ids], size[ids])] != want
            if wrong.any():
                bad = np.unique(owner[wrong])
                keep = ~np.isin(owner, bad)
                good[bad], want, owner = False, want[keep], owner[keep]
        return sides[0].of(good), sides[1].of(good)

    def written_groups(self, a: Side, b: Side, groups: Groups) -> tuple[bytes, np.ndarray]:
        """``a1,a2|b1;a3|b2,b3;`` for the groups of all texts, and each text's offsets."""
        n = len(a.ids) + len(b.ids)
        ids, mark = np.empty(n, np.int64), np.full(n, ord(","), np.uint8)
        place_a = np.arange(len(a.ids)) + np.searchsorted(groups.b, groups.a, "left")
        place_b = np.arange(len(b.ids)) + np.searchsorted(groups.a, groups.b, "right")
        ids[place_a], ids[place_b] = a.ids, b.ids
        for place, group, last in ((place_a, groups.a, "|"), (place_b, groups.b, ";")):
            mark[place[np.diff(group, append=-1) != 0]] = ord(last)
        letters, length = self.digits[ids], self.n_digits[ids]
        letters[np.arange(n), length] = mark
        ends = np.concatenate(([0], np.cumsum(length + 1)))[a.bounds + b.bounds]
        return letters[np.arange(8) <= length[:, None]].tobytes(), ends


_DOC = {"doc_id": "bigint", "n_a": "bigint", "n_b": "bigint", "n_groups": "bigint",
        "n_links": "bigint", "groups_sha256": "string"}


def _align(aligner: Aligner, batch: pa.RecordBatch) -> tuple[dict[str, list], np.ndarray, np.ndarray]:
    """Results of each document, and the id pair and document of each link."""
    a, b = aligner.sides(batch.column("text"))
    groups = coalesce(a.sizes, b.sizes)
    flat, ends = aligner.written_groups(a, b, groups)
    text_of_a = np.repeat(np.arange(batch.num_rows), np.diff(a.bounds))
    link_doc = text_of_a[groups.link_a]
    new = np.diff(groups.a, prepend=-1) != 0
    view = memoryview(flat)
    return {
        "doc_id": batch.column("doc_id").to_pylist(),
        "n_a": np.diff(a.bounds).tolist(), "n_b": np.diff(b.bounds).tolist(),
        "n_groups": np.bincount(text_of_a[new], minlength=batch.num_rows).tolist(),
        "n_links": np.bincount(link_doc, minlength=batch.num_rows).tolist(),
        "groups_sha256": [hashlib.sha256(view[x:y - 1]).hexdigest() if y > x else ""
                          for x, y in zip(ends[:-1].tolist(), ends[1:].tolist())],
    }, (a.ids[groups.link_a] << 32) | b.ids[groups.link_b], link_doc


def align_documents(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Align the byte-pair tokens of ``path_a`` with the SentencePiece tokens of
    ``path_b`` for every whole text of ``docs`` (doc_id, text; other columns are not
    kept), each with a space in front.

    Returns per row: doc_id, n_a and n_b (tokens), n_groups, n_links (overlapping token
    pairs), n_best (links whose id pair is the commonest of its second id over all
    texts, ties included), count_sum (how often the pairs of its links are linked over
    all texts, summed) and groups_sha256 (of the ids of all groups, as
    ``a1,a2|b1;a3|b2,b3``).  A text that is null or empty, or that the tokens of either
    side do not spell, has no tokens: zeros and an empty text for the digest.  Repeated
    rows and null ids all stay and count."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner.of(path_a, path_b)
        for block in slices(batches, "text", BLOCK_BYTES):
            results, pairs, owner = _align(aligner, block)
            pair, at = np.unique(pairs, return_inverse=True)
            total = np.bincount(at, minlength=len(pair))
            # Each pair of a document once, with its number of links.
            links, times = np.unique(owner * len(pair) + at, return_counts=True)
            owner, at = np.divmod(links, max(len(pair), 1))
            size = np.bincount(owner, minlength=block.num_rows)
            short = [v.astype(np.int32) for v in (size, at, times)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([v]) for v in (*results.values(), pair, total, *short)],
                [*_DOC, "pair", "total", "size", "at", "times"])

    blocks = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        align, ", ".join([*(f"{name} array<{kind}>" for name, kind in _DOC.items()),
                          "pair array<bigint>", "total array<bigint>",
                          *(f"{name} array<int>" for name in ("size", "at", "times"))]))
    with setting(docs.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES):
        blocks = written(blocks.withColumn("block", F.monotonically_increasing_id()), "blocks",
                         **WRITE_SOON)
    sent = blocks.select("block", F.explode(F.arrays_zip("pair", "total")).alias("sent")).select(
        "block", "sent.*")
    counts = written(sent.groupBy("pair").agg(F.sum("total").alias("count")), "pair_counts")
    second = F.expr("pair & 4294967295").alias("second")
    best = counts.groupBy(second).agg(F.max("count").alias("most"))
    counts = counts.withColumn("second", second).join(best, "second").select(
        "pair", "count", (F.col("count") == F.col("most")).alias("best"))
    back = sent.select(F.col("block").alias("to"), "pair").join(counts, "pair")

    def total(block: pa.Table, counts: pa.Table) -> pa.Table:
        row = {name: block.column(name).combine_chunks().flatten() for name in
               (*_DOC, "size", "at", "times")}
        size, at, times = (row[c].to_numpy(zero_copy_only=False) for c in ("size", "at", "times"))
        order = np.argsort(counts.column("pair").to_numpy())
        count = counts.column("count").to_numpy()[order][at]
        best = counts.column("best").to_numpy()[order][at]
        ends = np.concatenate(([0], np.cumsum(size)))
        sums = {name: pa.array(np.diff(np.concatenate(([0], np.cumsum(times * value)))[ends]))
                for name, value in (("n_best", best), ("count_sum", count))}
        return pa.table({name: row[name] for name in _DOC} | sums)

    return blocks.drop("pair", "total").groupBy("block").cogroup(back.groupBy("to")).applyInArrow(
        total, ", ".join([*(f"{name} {kind}" for name, kind in _DOC.items()),
                          "n_best bigint", "count_sum bigint"]))

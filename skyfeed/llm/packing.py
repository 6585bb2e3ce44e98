"""Packing of documents into training sequences by a grouping genetic algorithm.

Documents become token ids with an end id; only those longer than a sequence
are cut.  Pieces are dealt at random into packs of bounded size.  For every
pack several islands evolve packings of their own: a crossover injects whole
well-filled sequences of one parent into the other, dissolves the sequences
that held the same pieces, and best-fits the displaced pieces.  Between epochs
each island's elite migrates to the next one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfeed.llm.bpe import BpeEncoder, with_end
from skyfeed.llm.tables import written
from skyfeed.llm.text import slices

PIECES = ("piece_id bigint, doc_id bigint, piece int, start bigint, length bigint, "
          "ids_crc32 bigint")
#: Pieces in a pack on average; a pack is the unit of work of an island.
PACK_PIECES = 16_000
ISLANDS, EPOCHS, GENERATIONS, POPULATION = 3, 2, 4, 4


def token_pieces(docs: DataFrame, capacity: int, tokenizer: str, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each piece of each document: where it starts in the
    document's ids, its length and the CRC-32 of its ids.  Documents of up to
    ``capacity`` ids are one piece; longer ones are cut so that only the first
    piece is shorter than ``capacity``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, made = BpeEncoder.of(tokenizer), TaskContext.get().partitionId() << 33
        for batch in slices(batches, "text"):
            ids, bounds = with_end(*encoder.encode(batch.column("text")), end_id)
            sizes = np.diff(bounds)
            counts = -(-sizes // capacity)
            doc = np.repeat(np.arange(len(sizes)), counts)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
            head = sizes - (counts - 1) * capacity
            start = np.where(piece == 0, 0, head[doc] + (piece - 1) * capacity)
            length = np.where(piece == 0, head[doc], capacity)
            raw = memoryview(ids.astype("<u4").tobytes())
            at = (bounds[:-1][doc] + start) * 4
            crcs = [zlib.crc32(raw[a:b]) for a, b in
                    zip(at.tolist(), (at + length * 4).tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(made + np.arange(len(doc))), batch.column("id").take(pa.array(doc)),
                 pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length),
                 pa.array(crcs, pa.int64())],
                ["piece_id", "doc_id", "piece", "start", "length", "ids_crc32"])
            made += len(doc)

    return docs.select(F.col(id_col).cast("bigint").alias("id"),
                       F.col(text_col).cast("string").alias("text")).mapInArrow(cut, PIECES)


def best_fit(lengths: np.ndarray, order: np.ndarray, bins: np.ndarray, room: list[int],
             capacity: int) -> None:
    """Put the pieces of ``order`` one by one into the fullest sequence that has
    room for them, or a new one.  ``bins`` and ``room`` are changed in place."""
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    mask = 0
    for k, free in enumerate(room):
        if free:
            open_bins[free].append(k)
            mask |= 1 << free
    for item in order.tolist():
        need = int(lengths[item])
        fits = mask >> need
        if fits:
            free = need + (fits & -fits).bit_length() - 1
            k = open_bins[free].pop()
            if not open_bins[free]:
                mask ^= 1 << free
        else:
            free, k = capacity, len(room)
            room.append(capacity)
        free -= need
        room[k] = free
        bins[item] = k
        if free:
            open_bins[free].append(k)
            mask |= 1 << free


def fitness(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> tuple[int, float]:
    """More is better: few sequences first, then unevenly filled ones, as these
    leave the largest gaps together."""
    fill = np.bincount(bins, lengths) / capacity
    return -int((fill > 0).sum()), float((fill ** 2).sum())


def crossover(lengths: np.ndarray, giver: np.ndarray, taker: np.ndarray, capacity: int,
              rng: np.random.Generator) -> np.ndarray:
    """Inject whole well-filled sequences of ``giver`` into ``taker``."""
    fill = np.bincount(giver, lengths)
    good = (fill >= 0.995 * capacity) & (rng.random(len(fill)) < 0.5)
    taken = good[giver]
    # Sequences of the taker that hold a piece twice now, or are badly filled, dissolve.
    broken = np.zeros(int(taker.max()) + 1, bool)
    broken[taker[taken]] = True
    broken |= np.bincount(taker, lengths, len(broken)) < 0.95 * capacity
    keep = ~taken & ~broken[taker]
    child = np.full(len(lengths), -1)
    _, child[taken] = np.unique(giver[taken], return_inverse=True)
    n = int(child.max()) + 1
    if keep.any():
        child[keep] = n + np.unique(taker[keep], return_inverse=True)[1]
    rest = np.flatnonzero(child < 0)
    room = (capacity - np.bincount(child[child >= 0], lengths[child >= 0])).astype(int).tolist()
    rest = rest[np.argsort(-lengths[rest] * rng.uniform(0.97, 1.0, len(rest)), kind="stable")]
    best_fit(lengths, rest, child, room, capacity)
    return child


def evolve(lengths: np.ndarray, capacity: int, seed: int, elites: list[np.ndarray]
           ) -> np.ndarray:
    """The best packing an island finds, starting from ``elites`` and from
    best-fit packings in slightly different orders."""
    rng = np.random.default_rng(seed)
    least = -(-int(lengths.sum()) // capacity)
    people = list(elites)
    while len(people) < POPULATION:
        spread = 0.03 * len(people)
        order = np.argsort(-lengths * rng.uniform(1 - spread, 1.0, len(lengths)), kind="stable")
        bins = np.full(len(lengths), -1)
        best_fit(lengths, order, bins, [], capacity)
        people.append(bins)
        if int(bins.max()) + 1 == least:
            return bins
    score = lambda bins: fitness(lengths, bins, capacity)
    people.sort(key=score, reverse=True)
    for _ in range(GENERATIONS):
        if -score(people[0])[0] == least:
            break
        a, b = rng.choice(len(people), 2, replace=False)
        child = crossover(lengths, people[min(a, b)], people[max(a, b)], capacity, rng)
        people = sorted([*people, child], key=score, reverse=True)[:POPULATION]
    return people[0]


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (see `token_pieces`): pieces of
    a sequence follow each other without gaps and fill ``capacity`` at most.

    ``pieces`` has to be a written table, as its ids must not change between
    readings."""
    full = (pieces.where(F.col("length") == capacity)
            .withColumns({"sequence_id": -1 - F.col("piece_id"), "offset": F.lit(0).cast("bigint")}))
    rest = pieces.where(F.col("length") < capacity)
    packs = max(1, -(-rest.count() // PACK_PIECES))
    state = (rest.groupBy(F.pmod(F.xxhash64("piece_id"), F.lit(packs)).alias("pack"))
             .agg(F.sort_array(F.collect_list(F.struct("piece_id", "length"))).alias("items"))
             .select("pack", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
                     F.col("items.piece_id").alias("piece_ids"),
                     F.col("items.length").alias("lengths"),
                     F.array().cast("array<array<int>>").alias("elites")))
    columns = ("pack bigint, island int, piece_ids array<bigint>, lengths array<bigint>, "
               "elites array<array<int>>")
    for epoch in range(EPOCHS):
        def island(frames: Iterator[pd.DataFrame], epoch: int = epoch) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for row in frame.itertuples(index=False):
                    lengths = np.asarray(row.lengths)
                    best = evolve(lengths, capacity, hash((row.pack, row.island, epoch)) % 2**32,
                                  [np.asarray(e) for e in row.elites])
                    yield pd.DataFrame({"pack": [row.pack], "island": [row.island],
                                        "piece_ids": [row.piece_ids], "lengths": [row.lengths],
                                        "elites": [[best.astype(np.int32)]]})

        state = written(state.repartition("pack", "island").mapInPandas(island, columns),
                        f"epoch_{epoch}")
        if epoch + 1 < EPOCHS:
            visitors = state.select("pack", ((F.col("island") + 1) % ISLANDS).alias("island"),
                                    F.col("elites").alias("visitors"))
            state = state.join(visitors, ["pack", "island"]).select(
                "pack", "island", "piece_ids", "lengths",
                F.concat("elites", "visitors").alias("elites"))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                lengths, bins = np.asarray(row.lengths), np.asarray(row.best)
                order = np.argsort(bins, kind="stable")
                ends = np.cumsum(lengths[order])
                first = np.searchsorted(bins[order], bins[order])
                before = np.concatenate(([0], ends))
                yield pd.DataFrame({
                    "piece_id": np.asarray(row.piece_ids)[order],
                    "sequence_id": (np.int64(row.pack) << 32) + bins[order],
                    "offset": before[:-1] - before[first]})

    n_used = F.array_max(F.col("elites")[0])
    best = (state.groupBy("pack").agg(F.min_by(F.struct("piece_ids", "lengths", "elites"),
                                               F.struct(n_used, "island")).alias("s"))
            .select("pack", "s.piece_ids", "s.lengths", F.col("s.elites")[0].alias("best")))
    placed = best.mapInPandas(place, "piece_id bigint, sequence_id bigint, offset bigint")
    return full.unionByName(rest.join(placed, "piece_id")).drop("piece_id")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of ``capacity`` ids at most: doc_id,
    piece, start, length, ids_crc32, sequence_id and offset.

    A null or empty text is one piece with the end id only.  Rows with equal or
    null ids are all packed.  An empty table gives an empty result.  Other
    columns are not kept."""
    return pack(written(token_pieces(docs, capacity, tokenizer, end_id, id_col, text_col),
                        "pieces"), capacity)

"""Removal of passages that an earlier document holds too, byte for byte.

Two documents share a passage where they have a string of ``length`` bytes in common.
All such strings of a document, its windows, are dealt to shards by content: each
belongs to the window's anchor, the least hash among its shorter substrings, so equal
windows have equal anchors.  Neighbouring windows of one anchor travel as one piece of
text.  Only anchors that several documents have matter, and equal pieces count as one.

Where an anchor's pieces differ, they may still have windows in common.  Each shard sorts
the suffixes of those pieces that have a window's hash in common with others.  Neighbours that agree in ``length`` bytes hold the same window,
which belongs to the document with the least id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfeed.llm.suffix_sorting import common_prefixes, suffix_array
from skyfeed.llm.tables import written
from skyfeed.llm.text import SpanHashes, ragged, slices, text_bytes

#: Bytes of pieces that a shard holds on average; sorting takes some 100 times as much memory.
SHARD_BYTES = 500_000
#: Bytes of text cut into pieces at a time.
TEXT_BYTES = 500_000
#: Shares of the anchors whose pieces are looked up one after the other.
SHARES = 2
#: Pieces of one anchor that stay together; where there are more, their windows are dealt
#: out one by one.
ANCHOR_PIECES = 5000
#: The half of an anchor's number that tells its place.
_POSITION = np.uint64(0xFFFFFFFF)


def pieces(data: np.ndarray, offsets: np.ndarray, length: int
           ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of windows, anchor and digest of each piece.  A piece holds
    neighbouring windows of one text with one anchor; it ends with its last window.

    Where a phrase comes again and again, so does its anchor: such a run is cut into pieces
    of as many windows as one place can be the anchor of."""
    short = length // 2
    n = len(data) - length + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    hashes = SpanHashes(data)
    at = np.arange(len(data) - short + 1)
    grams = hashes.of(at, at + short)
    # The upper half of each value is a hash, the lower half its place.
    least = (grams & ~_POSITION) | at.astype(np.uint64)
    width, span = length - short + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:n], least[width - span:width - span + n])
    place = (least & _POSITION).astype(np.int64)
    whole = np.ones(n, bool)  # windows within one text
    inner = offsets[1:-1]
    broken = ragged(np.maximum(inner - length + 1, 0), inner - np.maximum(inner - length + 1, 0))
    whole[broken[broken < n]] = False
    new = whole.copy()
    new[1:] &= (place[1:] != place[:-1]) | ~whole[:-1]
    starts = np.flatnonzero(new)
    ends = np.flatnonzero(whole & ~np.append(whole[1:] & ~new[1:], False)) + 1
    anchors = grams[place[starts]]
    first = np.ones(len(starts), bool)
    first[1:] = (anchors[1:] != anchors[:-1]) | (starts[1:] != ends[:-1])
    starts, anchors, ends = starts[first], anchors[first], ends[np.append(first[1:], True)[:len(first)]]
    parts = (ends - starts + width - 1) // width
    run = np.repeat(np.arange(len(starts)), parts)
    starts = starts[run] + width * ragged(np.zeros(len(parts), np.int64), parts)
    ends = np.minimum(starts + width, ends[run])
    return (starts, ends - starts, anchors[run].view(np.int64),
            hashes.of(starts, ends + length - 1).view(np.int64))


def _occurrences(docs: DataFrame, length: int, share: int) -> DataFrame:
    """anchor, doc, digest and place of every piece whose anchor is of this share; the
    place is its start in the text times 64 plus its number of windows."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", TEXT_BYTES):
            data, offsets = text_bytes(batch.column("text"))
            found = pieces(data, offsets, length)
            starts, counts, anchors, digests = (v[found[2] % SHARES == share] for v in found)
            text = np.searchsorted(offsets, starts, "right") - 1
            doc = batch.column("doc").to_numpy(zero_copy_only=False)[text]
            yield pa.RecordBatch.from_arrays(
                [pa.array(v) for v in (anchors, doc, digests, (starts - offsets[text]) * 64 + counts)],
                ["anchor", "doc", "piece", "place"])

    return docs.mapInArrow(cut, "anchor bigint, doc bigint, piece bigint, place bigint")


def _shared_anchors(occurrences: DataFrame) -> DataFrame:
    """The occurrences of anchors that more than one document has."""
    by_anchor = Window.partitionBy("anchor")
    return (occurrences
            .withColumns({"low": F.min("doc").over(by_anchor), "high": F.max("doc").over(by_anchor)})
            .where("low < high").drop("low", "high"))


def _removable(shared: DataFrame) -> DataFrame:
    """Occurrences that hold windows of earlier documents, or may do so: copies of a piece of
    an earlier document, and pieces of an anchor with others (``n_pieces``).

    ``owner`` is the first document with the piece, and ``nth`` counts its occurrences from
    there.  Rows that lie together by anchor stay where they are."""
    in_order = Window.partitionBy("anchor", "piece").orderBy("doc")
    return (shared
            .withColumns({"nth": F.row_number().over(in_order), "owner": F.min("doc").over(in_order)})
            .withColumn("n_pieces", F.count_if(F.col("nth") == 1).over(Window.partitionBy("anchor")))
            # The windows of an anchor with one piece are in no other piece.
            .where("doc > owner OR n_pieces > 1"))


def _piece_texts(docs: DataFrame, found: DataFrame, length: int) -> DataFrame:
    """key, piece, shift, doc and text of each piece that ``found`` (doc, piece, place,
    anchor, apart) names.  Of an anchor with very many pieces every window goes by
    itself, with its own digest as its key."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", TEXT_BYTES):
            data, offsets = text_bytes(batch.column("text"))
            lists = batch.column("pieces")
            rows = lists.flatten()
            piece, place, anchor = (rows.field(c).to_numpy(zero_copy_only=False)
                                    for c in ("piece", "place", "anchor"))
            apart = rows.field("apart").to_numpy(zero_copy_only=False)
            text = np.repeat(np.arange(batch.num_rows),
                             lists.value_lengths().to_numpy(zero_copy_only=False))
            starts = offsets[text] + place // 64
            ends = starts + place % 64 + length - 1
            hashes = SpanHashes(data)
            # Rows that repeat an id with another text do not hold the piece.
            own = ends <= offsets[text + 1]
            own[own] = hashes.of(starts[own], ends[own]).view(np.int64) == piece[own]
            counts = np.where(apart, place % 64, 1) * own
            row = np.repeat(np.arange(len(piece)), counts)
            shift = ragged(np.zeros(len(counts), np.int64), counts)
            starts = starts[row] + shift
            ends = np.where(apart[row], starts + length, ends[row])
            key = np.where(apart[row], hashes.of(starts, ends).view(np.int64), anchor[row])
            sizes = ends - starts
            yield pa.RecordBatch.from_arrays([
                pa.array(key), pa.array(anchor[row]), pa.array(piece[row]), pa.array(shift),
                pa.array(batch.column("doc").to_numpy(zero_copy_only=False)[text[row]]),
                pa.BinaryArray.from_buffers(pa.binary(), len(row), [
                    None, pa.py_buffer(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)),
                    pa.py_buffer(data[ragged(starts, sizes)])])],
                ["key", "anchor", "piece", "shift", "doc", "text"])

    wanted = found.groupBy("doc").agg(
        F.collect_list(F.struct("piece", "place", "anchor", "apart")).alias("pieces"))
    return docs.join(wanted, "doc").select("text", "pieces", "doc").mapInArrow(
        read, "key bigint, anchor bigint, piece bigint, shift bigint, doc bigint, text binary")


def meeting(texts: pa.Array, length: int) -> np.ndarray:
    """Whether each text has ``length`` bytes whose hash occurs again among the texts.
    All others have no such string in common with another text."""
    column = texts.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:][:len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    counts = np.diff(offsets) - length + 1
    starts = ragged(offsets[:-1] - offsets[0], counts)
    hashes = SpanHashes(data).of(starts, starts + length)
    order = np.argsort(hashes)
    again = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    found = np.zeros(len(texts), bool)
    found[np.repeat(np.arange(len(texts)), counts)[order[np.concatenate((again, again + 1))]]] = True
    return found


def earlier_windows(texts: pa.Array, docs: np.ndarray, length: int) -> np.ndarray:
    """For each text a number whose bit k is set if the ``length`` bytes from its byte k
    on are also in a text of a smaller document.  No text is shorter than ``length``."""
    found = np.zeros(len(texts), np.int64)
    some = meeting(texts, length)
    if some.any():
        found[some] = _sorted_windows(texts.filter(pa.array(some)), docs[some], length)
    return found


def _sorted_windows(texts: pa.Array, docs: np.ndarray, length: int) -> np.ndarray:
    """As ``earlier_windows``, by sorting the suffixes of all texts."""
    sizes = np.array([len(t) for t in texts.to_pylist()])
    flat = np.frombuffer(b"".join(t + b"\xff" for t in texts.to_pylist()), np.uint8)
    # UTF-8 has no byte 255: it becomes 1 and parts the texts; 0 marks the end.
    text = np.append(flat + np.uint8(2), np.uint8(0)).astype(np.uint8)
    starts = np.cumsum(sizes + 1) - sizes - 1
    order = suffix_array(text)
    common = common_prefixes(text, order, starts, length + int(sizes.max()) + 8)[order]
    owner = np.repeat(np.arange(len(sizes) + 1), np.append(sizes + 1, 1))[order]
    shift = order - np.append(starts, len(text) - 1)[owner]
    windows = np.append(sizes - length + 1, 0)[owner]
    group = np.flatnonzero(common < length)
    doc = np.append(docs, 0)[owner]
    doc = np.where(shift < windows, doc, np.iinfo(np.int64).max)
    first = np.repeat(np.minimum.reduceat(doc, group), np.diff(np.append(group, len(order))))
    hit = (shift < windows) & (first < doc)
    found = np.zeros(len(sizes), np.int64)
    np.bitwise_or.at(found, owner[hit], np.int64(1) << shift[hit])
    return found


def _without(docs: DataFrame, removed: DataFrame, length: int) -> DataFrame:
    """Take the windows that ``removed`` (doc, piece, place, windows) names out of the texts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", TEXT_BYTES):
            data, offsets = text_bytes(batch.column("text"))
            lists = batch.column("removed")
            rows = lists.flatten()
            piece, place, windows = (rows.field(c).to_numpy(zero_copy_only=False)
                                     for c in ("piece", "place", "windows"))
            text = np.repeat(np.arange(batch.num_rows), lists.value_lengths().fill_null(0)
                             .to_numpy(zero_copy_only=False))
            starts = offsets[text] + place // 64
            ends = starts + place % 64 + length - 1
            own = ends <= offsets[text + 1]
            if own.any():
                own[own] = SpanHashes(data).of(starts[own], ends[own]).view(np.int64) == piece[own]
            starts, windows = starts[own], windows[own]
            depth = np.zeros(len(data) + 1, np.int64)
            for bit in range(length):
                at = starts[(windows >> bit) & 1 == 1] + bit
                np.add.at(depth, at, 1)
                np.add.at(depth, at + length, -1)
            gone = np.cumsum(depth)[:-1] > 0
            begins = gone & ~np.concatenate(([False], gone[:-1]))[:len(gone)]
            edges = offsets[:-1][np.diff(offsets) > 0]
            begins[edges] = gone[edges]  # a span ends with its text
            totals = [np.diff(np.concatenate(([0], np.cumsum(x)))[offsets]) for x in (gone, begins)]
            sizes = np.diff(offsets)
            kept = np.concatenate(([0], np.cumsum(sizes - totals[0])))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(sizes), pa.array(totals[0]), pa.array(totals[1]),
                pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [
                    None, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(data[~gone])]
                    ).cast(pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    lists = removed.groupBy("doc").agg(
        F.collect_list(F.struct("piece", "place", "windows")).alias("removed"))
    return docs.join(lists, "doc", "left").select("doc_id", "text", "removed").mapInArrow(
        cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes (64 at most) that also
    starts in a document with a smaller doc_id.

    ``docs`` has doc_id and text; other columns are not kept.  Strings are judged on the
    texts as they came, overlaps count, and no string reaches from one text into the next.
    Returns for each row: doc_id, n_bytes, n_removed, n_spans (stretches removed) and kept
    (the bytes left).  A null text is an empty one.  Rows with equal ids take nothing from
    each other; a row without an id keeps its text, and others keep theirs beside it."""
    if not 2 <= length <= 64:
        raise ValueError("length must be from 2 to 64 bytes")
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    named = docs.select(F.col("doc_id").alias("doc"), "text").where("doc IS NOT NULL")
    # One share of the anchors after the other: most pieces are in no other document, and
    # only those of one share lie on disk before they are dropped.
    places = reduce(DataFrame.union, [
        written(_removable(_shared_anchors(_occurrences(named, length, share))), f"places_{share}")
        for share in range(SHARES)])
    first = places.where("nth = 1 AND n_pieces > 1").select(
        "anchor", "piece", "place", "doc", (F.col("n_pieces") > ANCHOR_PIECES).alias("apart"))
    texts = written(_piece_texts(named, first, length), "piece_texts")
    total = texts.agg(F.sum(F.length("text"))).first()[0] or 0

    def sort(shard: pa.Table) -> pa.Table:
        windows = earlier_windows(shard.column("text").combine_chunks(),
                                  shard.column("doc").to_numpy(), length)
        shifted = windows << shard.column("shift").to_numpy()
        hit = pa.array(windows != 0)
        return pa.table({"anchor": shard.column("anchor"), "piece": shard.column("piece"),
                         "windows": pa.array(shifted)}).filter(hit)

    shard = F.pmod(F.xxhash64("key"), F.lit(total // SHARD_BYTES + 1)).alias("shard")
    earlier = written(texts.groupBy(shard).applyInArrow(
        sort, "anchor bigint, piece bigint, windows bigint").groupBy("anchor", "piece").agg(
        F.bit_or("windows").alias("earlier")), "earlier")
    # All windows of a piece are in its first document, some of them in earlier ones.
    every = F.expr("shiftleft(1L, CAST(place % 64 AS int)) - 1")
    removed = places.where("doc > owner").select("doc", "piece", "place", every.alias("windows")).union(
        places.where("doc = owner").join(earlier, ["anchor", "piece"]).select(
            "doc", "piece", "place", "earlier"))
    # The shuffled places leave the disk before the texts are shuffled.
    removed = written(removed, "removed")
    return _without(docs.withColumn("doc", F.col("doc_id")), removed, length)


def removal_digests(found: DataFrame) -> DataFrame:
    """For rows of ``remove_repeats``, the SHA-256 of the bytes left in their place."""
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans",
                        F.sha2("kept", 256).alias("kept_sha256"))

"""Exact self-join of documents on the Jaccard similarity of their n-grams.

All n-grams have one global order, that of their 64-bit hashes, and the order
is cut into fragments (vertical partitioning).

* Search: two sets that are similar enough differ in D n-grams at most, so of
  D + k fragments k at least are the same in both.  Sets that agree in as many
  whole fragments meet; how many fragments there are depends on the set's size.
* Count: for documents that met, the overlap of every pair is counted in each
  fragment by itself and summed over the fragments.

Documents with equal sets are one class from the start, so copies cost nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfeed.llm.blocks import deal
from skyfeed.llm.tables import written
from skyfeed.llm.text import mix, ragged, slices, span_hashes, text_bytes, word_spans
from skyfeed.operators.graph import min_label_components

#: Sets with a common fragment that are paired with each other.  Where more have
#: it the fragment is hot, and they are tied to a node of its own instead.
PAIRED = 16
#: Documents, and n-grams, that one task compares with each other.
BLOCK_DOCS, BLOCK_GRAMS = 1500, 1_500_000
#: Sets whose fragments a task looks through at a time.
SPREAD_SETS = 3000
_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def ngram_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of every text one after another, and the
    offsets of each text in them.  A text with fewer words than ``words`` has
    its whole word sequence as its only n-gram; one without words has none."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    parts = [_slice_sets(part.column(0), words)
             for part in slices([pa.record_batch([column], ["text"])], "text")]
    sizes = [np.diff(bounds) for _, bounds in parts]
    return (np.concatenate([np.zeros(0, np.uint64), *(grams for grams, _ in parts)]),
            np.cumsum(np.concatenate([np.zeros(1, np.int64), *sizes])))


def _slice_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(column)
    starts, ends, first = word_spans(data, offsets)
    hashes = span_hashes(data, starts, ends, fold_case=True)
    counts = np.diff(first)
    gram = np.zeros(len(hashes), np.uint64)
    left = np.repeat(first[1:], counts) - np.arange(len(hashes))  # words from here to the end
    for k in range(words):
        there = left > k
        gram[there] = gram[there] * _FACTOR + hashes[np.flatnonzero(there) + k]
    gram = mix(gram)
    sizes = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    sets = [np.unique(gram[a:a + n]) for a, n in zip(first[:-1].tolist(), sizes.tolist())]
    bounds = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int64)
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), bounds


def size_bands(percent: int, largest: int) -> list[tuple[int, int, int]]:
    """Ranges (least, most, differences) of set sizes: sets within a range that
    are similar enough differ in so many n-grams at most.  Sets too small to
    differ at all need no range."""
    bands, least = [], 1
    while least <= largest:
        most = max(least, least * 3 // 2)
        while 2 * (most + 1) * (100 - percent) < 100 + percent:
            most += 1
        differences = 2 * most * (100 - percent) // (100 + percent)
        if differences:
            bands.append((least, most, differences))
        least = most + 1
    return bands


def _running(values: np.ndarray) -> np.ndarray:
    """Running sums modulo 2^64, from 0."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=sums[1:], dtype=np.uint64)
    return sums


def fragment_keys(grams: np.ndarray, bounds: np.ndarray, percent: int
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, key, need) of all fragments of all sets: a similar set has ``need``
    fragments of this set at least.

    A set takes part in the range of its size and in the next one if sets there
    can be similar to it.  Where too few of a set's fragments hold anything to
    be sure that a similar set shares one, it adds keys of finer fragments."""
    sizes = np.diff(bounds)
    texts, keys, needs = [], [], []
    sums = _running(mix(grams + _FACTOR))
    for least, most, differences in size_bands(percent, int(sizes.max(initial=0)) * 100 // percent + 1):
        here = np.flatnonzero((sizes * 100 >= least * percent) & (sizes <= most))
        fragments = differences + 1 + differences // 5
        while len(here):
            n = sizes[here]
            at = np.repeat(bounds[here] - np.cumsum(n) + n, n) + np.arange(int(n.sum()))
            owner = np.repeat(here, n)
            part = ((grams[at] >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)
            new = np.flatnonzero(np.concatenate(
                ([True], (owner[1:] != owner[:-1]) | (part[1:] != part[:-1]))))
            stop = np.append(new[1:], len(at))
            digest = sums[at[stop - 1] + 1] - sums[at[new]]
            texts.append(owner[new])
            keys.append(mix(digest + mix(part[new] * _FACTOR + np.uint64(most * 4096 + fragments))))
            filled = np.bincount(owner[new], minlength=len(sizes))
            needs.append(np.clip(filled[owner[new]] - differences, 1, 127))
            filled = filled[here]
            here, fragments = here[filled <= differences], fragments * 4
    if not texts:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(texts), np.concatenate(keys), np.concatenate(needs)


def _digest(grams: np.ndarray, bounds: np.ndarray, salt: int) -> np.ndarray:
    """A 64-bit digest of every set."""
    return np.diff(_running(mix(grams + np.uint64(salt)))[bounds]).view(np.int64)


def _sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """doc, n_grams, a digest of its set and its fragments' keys and needs."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            grams, bounds = ngram_sets(batch.column("text"), words)
            sizes = np.diff(bounds)
            digests = [_digest(grams, bounds, salt) for salt in (1, 2)]
            owner, keys, needs = fragment_keys(grams, bounds, percent)
            order = np.argsort(owner, kind="stable")
            ends = pa.array(np.concatenate(
                ([0], np.cumsum(np.bincount(owner, minlength=len(sizes))))).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(sizes), *map(pa.array, digests),
                 pa.ListArray.from_arrays(ends, pa.array(keys[order].view(np.int64))),
                 pa.ListArray.from_arrays(ends, pa.array(needs[order].astype(np.int8)))],
                ["doc", "n_grams", "digest_1", "digest_2", "keys", "needs"])

    return docs.mapInArrow(make, "doc bigint, n_grams bigint, digest_1 bigint, digest_2 bigint, "
                                 "keys array<bigint>, needs array<tinyint>")


_MEETING = pa.schema([("key", pa.int64()), ("a", pa.int64()), ("b", pa.int64()),
                      ("need", pa.int8()), ("hot", pa.int32())])


def _first_of_set(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For rows sorted by key and id, whether each is the first of its kind."""
    return np.concatenate(([True], (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])))


def _hot_rows(keys: np.ndarray, marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows sorted by key: the first row of each row's key, and whether the key
    is hot: it has more than ``PAIRED`` rows or a marked one."""
    new = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    size = np.diff(np.append(new, len(keys)))
    hot = (size > PAIRED) | np.logical_or.reduceat(marked, new)
    return np.repeat(new, size), np.repeat(hot, size)


def _ties(heads: np.ndarray, ids: np.ndarray, needs: np.ndarray, sign: int) -> pa.RecordBatch:
    """Each (head, id) once with its least need and the number of its rows."""
    ties, of, count = np.unique(np.stack((heads, ids)), axis=1, return_inverse=True,
                                return_counts=True)
    least = np.full(ties.shape[1], 127, np.int8)
    np.minimum.at(least, of.reshape(-1), needs)
    return pa.RecordBatch.from_arrays(
        [pa.array(ties[0] ^ (ties[1] >> 1)), pa.array(ties[0]), pa.array(ties[1]), pa.array(least),
         pa.array((sign * count).astype(np.int32))], schema=_MEETING)


def _meetings(sets: DataFrame) -> DataFrame:
    """Edges (src, dst) that connect the digests of all similar sets.

    Two similar sets have ``need`` fragments in common at least.  Sets that share
    a fragment are paired.  A hot fragment is a node of the graph instead, named
    after the first set that has it, and sets are tied to that node.  If fewer
    than ``need`` of a set's fragments are hot, its similar sets are found by the
    others, and its ties do not count.  So a passage that very many documents
    share ties only documents that hold little else.

    Each task first ties its own sets where a fragment is hot and sends one of
    them on, so a fragment that a large part of all sets has stays small.  The
    nodes that tasks made for one fragment are joined whatever their sets hold."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, SPREAD_SETS) for b in batches
                      for k in range(0, b.num_rows, SPREAD_SETS)):
            lists = batch.column("keys")
            keys = lists.flatten().to_numpy(zero_copy_only=False)
            needs = batch.column("needs").flatten().to_numpy(zero_copy_only=False)
            ids = np.repeat(batch.column("digest_1").to_numpy(zero_copy_only=False),
                            lists.value_lengths().to_numpy(zero_copy_only=False))
            if not len(keys):
                continue
            order = np.lexsort((ids, keys))
            order = order[_first_of_set(keys[order], ids[order])]  # copies have equal digests
            keys, ids, needs = keys[order], ids[order], needs[order]
            first, hot = _hot_rows(keys, np.zeros(len(keys), bool))
            yield _ties(ids[first[hot]], ids[hot], needs[hot], 1)
            left = (first == np.arange(len(keys))) | ~hot
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[left]), pa.array(ids[left]), pa.nulls(int(left.sum()), pa.int64()),
                 pa.array(needs[left]), pa.array(-hot[left].astype(np.int32))], schema=_MEETING)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] | None = None
        for batch in _with_end(batches):
            if batch is None:
                rows = kept or [np.zeros(0, np.int64)] * 4
            else:
                yield batch.filter(batch.column("b").is_valid())
                batch = batch.filter(batch.column("b").is_null())
                rows = [batch.column(c).to_numpy(zero_copy_only=False)
                        for c in ("key", "a", "need", "hot")]
                if kept:
                    rows = [np.concatenate(x) for x in zip(kept, rows)]
                # The last key may go on in the next batch.
                whole = int(np.searchsorted(rows[0], rows[0][-1])) if len(rows[0]) else 0
                kept, rows = [x[whole:] for x in rows], [x[:whole] for x in rows]
            if not len(rows[0]):
                continue
            # Rows of one set differ in their marks at most; a marked one comes first.
            once = _first_of_set(rows[0], rows[1])
            keys, ids, needs, marks = (x[once] for x in rows)
            first, hot = _hot_rows(keys, marks < 0)
            # A marked set was tied by its task; its node joins that of the first set.
            for rows_of, sign in ((hot & (marks == 0), 1), (hot & (marks < 0), -1)):
                yield _ties(ids[first[rows_of]], ids[rows_of], needs[rows_of], sign)
            keys, ids, needs = keys[~hot], ids[~hot], needs[~hot]
            for step in range(1, min(PAIRED, len(keys))):
                at = np.flatnonzero(keys[step:] == keys[:-step])
                if not len(at):
                    break
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[at]), pa.array(ids[at]), pa.array(ids[at + step]),
                     pa.array(np.maximum(needs[at], needs[at + step])),
                     pa.array(np.zeros(len(at), np.int32))], schema=_MEETING)

    columns = "key bigint, a bigint, b bigint, need tinyint, hot int"
    met = written(sets.select("digest_1", "keys", "needs").mapInArrow(spread, columns)
                  .repartition("key").sortWithinPartitions("key", "a", "hot")
                  .mapInArrow(meet, columns)
                  .groupBy("a", "b", F.signum("hot").cast("int").alias("kind"))
                  .agg(F.count(F.lit(1)).alias("common"), F.min("need").alias("need"),
                       F.sum("hot").alias("hot")), "met")
    ties, pairs, same_node = (met.where(F.col("kind") == kind) for kind in (1, 0, -1))
    heat = written(ties.groupBy("b").agg(F.sum("hot").alias("heat"), F.min("need").alias("least")),
                   "heat")
    node_a, node_b = F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b")
    tied = ties.join(heat.where("heat >= least"), "b").select(node_a, "b")
    few = (pairs.where("common < need").join(heat.select("b", F.col("heat").alias("heat_b")), "b")
           .join(heat.select(F.col("b").alias("a"), F.col("heat").alias("heat_a")), "a")
           .where(F.col("common") >= F.col("need") - F.least("heat_a", "heat_b")).select("a", "b"))
    return (tied.unionByName(same_node.where("a != b").select(node_a, node_b)).unionByName(few)
            .unionByName(pairs.where("common >= need").select("a", "b"))
            .select(F.col("a").alias("src"), F.col("b").alias("dst")))


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def overlaps(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Common n-grams of every two sets: the columns of the incidence matrix are
    the n-grams that sets share, and each fragment of them gives partial counts.
    N-grams with the same sets are one column with their number as its weight, so
    a passage costs as much as one n-gram."""
    n = len(bounds) - 1
    total = np.zeros((n, n), np.float32)
    owner = np.repeat(np.arange(n), np.diff(bounds))
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    same = grams[1:] == grams[:-1]
    shared = np.concatenate((same, [False])) | np.concatenate(([False], same))
    grams, owner = grams[shared], owner[shared]
    if not len(grams):
        return total
    new = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
    size = np.diff(np.append(new, len(grams)))
    holders = np.add.reduceat(mix(owner.astype(np.uint64) + _FACTOR), new)
    _, one, weight = np.unique(holders, return_index=True, return_counts=True)
    owner = owner[ragged(new[one], size[one])]
    column = np.repeat(np.arange(len(one)), size[one])
    width = max(1, 4_000_000 // n)
    for left in range(0, int(column[-1]) + 1, width):
        a, b = np.searchsorted(column, (left, left + width))
        part = np.zeros((n, min(width, int(column[-1]) + 1 - left)), np.float32)
        part[owner[a:b], column[a:b] - left] = 1
        total += (part * weight[left:left + width].astype(np.float32)) @ part.T
    return total


def _components(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix the least row reachable from it."""
    label = np.arange(len(linked))
    rows, columns = np.nonzero(linked)
    while len(rows):
        least = label.copy()
        np.minimum.at(least, rows, label[columns])
        least = least[least]
        if (least == label).all():
            break
        label = least
    return label


def _links(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Compare the documents of each task (columns task, cluster, low, high,
    part, doc, digest_1, copies, ends, text): for each document the documents it
    links with, copies included, and the least one of its component there.  A row
    whose text has another digest is of another row with the same id."""

    def compare(table: pa.Table) -> pa.Table:
        grams, bounds = ngram_sets(table.column("text"), words)
        found = _digest(grams, bounds, 1)
        keys = [table.column(c).to_numpy() for c in ("digest_1", "doc", "cluster")]
        order = np.lexsort(keys)
        once = np.concatenate(([True], np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)))
        own = found[order] == keys[0][order]
        # The first row of each set whose text is its own; ids repeat at times.
        group = np.cumsum(once) - 1
        order = order[own][np.unique(group[own], return_index=True)[1]]
        table = table.drop_columns("text").take(pa.array(order)).combine_chunks()
        cluster = keys[2][order]
        sizes = np.diff(bounds)[order]
        grams = grams[ragged(bounds[order], sizes)]
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        docs, copies = table.column("doc").to_numpy(), table.column("copies").to_numpy()
        part, low, high = (table.column(c).to_numpy() for c in ("part", "low", "high"))
        ends = table.column("ends").to_numpy(zero_copy_only=False)
        least, links = docs.copy(), np.zeros(len(docs), np.int64)
        edges = np.flatnonzero(np.concatenate(([True], cluster[1:] != cluster[:-1], [True])))
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            own = bounds[a:b + 1]
            common = overlaps(grams[own[0]:own[-1]], own - own[0]).astype(np.int64)
            sizes = np.diff(own)
            linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
            np.fill_diagonal(linked, False)
            linked &= ends[a:b, None] | ends[None, a:b]
            if low[a] != high[a]:  # pairs within a part belong to another task
                linked &= part[a:b, None] != part[None, a:b]
            links[a:b] = linked @ copies[a:b]
            least[a:b] = docs[a:b][_components(linked)]
        return pa.table({"doc": docs, "least": least, "links": links})

    return members.groupBy("task").applyInArrow(compare, "doc bigint, least bigint, links bigint")


def jaccard_components(docs: DataFrame, words: int = 5, percent: int = 80,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Link documents whose sets of lower-cased ``words``-grams have a Jaccard
    similarity of ``percent`` hundredths or more.

    Returns for each document: doc_id, n_shingles (the size of its set),
    component_id (the least id reachable by links, its own included) and
    n_links (documents it links with directly).  Null, empty and blank texts
    have no n-grams and link with nothing.  Documents with equal texts link.
    Every row has its row in the result: rows that repeat an id are one document
    with several texts and get one component, and a row without an id links with
    nothing and has a null component.  Other columns are not kept."""
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc"),
                       F.col(text_col).cast("string").alias("text"))
    sets = written(_sets(docs, words, percent), "sets", compression="uncompressed")
    set_key = ["n_grams", "digest_1", "digest_2"]
    named = sets.where("doc IS NOT NULL")
    classes = written(named.where("n_grams > 0").groupBy(*set_key)
                      .agg(F.min("doc").alias("head"), F.count(F.lit(1)).alias("copies")),
                      "classes")
    plain = sets.select("doc", *set_key)
    # Documents without n-grams are classes of their own.
    heads = written(plain.join(classes, set_key, "left").select(
        "doc", "n_grams", F.when(F.col("doc").isNotNull(), F.coalesce("head", "doc")).alias("head"),
        F.when(F.col("doc").isNotNull(), F.col("copies")).alias("copies")), "heads")
    clusters = min_label_components(written(_meetings(named), "meetings"))
    members = (clusters.select(F.col("node").alias("digest_1"), F.col("label").alias("cluster"))
               .join(classes, "digest_1")
               .select(F.col("head").alias("doc"), "digest_1", "cluster", "n_grams", "copies"))
    # Similar sets have similar sizes: a cluster is cut into windows of two size
    # classes each, and a pair counts in the window that ends with its larger class.
    size_class = F.floor(F.ln("n_grams") / (1.001 * math.log(100 / percent)))
    members = (members.withColumn("class", size_class)
               .withColumn("window", F.explode(F.array(F.col("class"), F.col("class") + 1)))
               .select("doc", "digest_1", F.xxhash64("cluster", "window").alias("cluster"),
                       "n_grams", "copies",
                       (F.col("class") == F.col("window")).alias("ends")))
    links = written(_links(deal(written(members, "members"), F.greatest(
        F.count(F.lit(1)) / BLOCK_DOCS, F.sum("n_grams") / BLOCK_GRAMS)).join(docs, "doc"),
        words, percent), "links")
    parts = min_label_components(links.where("doc != least").select(
        F.col("doc").alias("src"), F.col("least").alias("dst")))
    counts = links.groupBy(F.col("doc").alias("head")).agg(F.sum("links").alias("links"))
    found = counts.join(parts.withColumnsRenamed({"node": "head", "label": "component"}),
                        "head", "left")
    return heads.join(found, "head", "left").select(
        F.col("doc").alias("doc_id"), F.col("n_grams").alias("n_shingles"),
        F.coalesce("component", "head").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"))

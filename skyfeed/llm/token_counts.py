"""Token counts under a unigram model, computed once for each shared prefix.

Texts are cut into pre-tokens in front of white space.  The distinct pre-tokens
of a batch form a trie, and the forward pass of the unigram model - the best
score of any way to cut a prefix into tokens - runs over the trie's nodes level
by level.  So words with a common beginning share the work for it, and the node
where a pre-token ends stores its number of tokens.

Vocabularies list tokens by falling frequency.  A token's probability follows
from its rank by Zipf's law, so any such vocabulary can be used as it is.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfeed.llm.text import SPACE, SpanHashes, slices, span_hashes, text_bytes


def zipf_scores(n: int) -> np.ndarray:
    """Log-probabilities of ``n`` tokens in order of frequency."""
    weights = 1 / (np.arange(n) + 2.7)
    return np.log(weights / weights.sum())


class UnigramCounter:
    """Counts tokens of Arrow string columns; one instance lives in each worker."""

    _loaded: dict[str, UnigramCounter] = {}

    @classmethod
    def of(cls, path: str) -> UnigramCounter:
        """From a file with one token a line: its bytes in base64, and its rank."""
        if path not in cls._loaded:
            with open(path, "rb") as lines:
                rows = sorted((int(rank), base64.b64decode(token))
                              for token, rank in map(bytes.split, lines))
            cls._loaded[path] = cls([token for _, token in rows])
        return cls._loaded[path]

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        sizes = np.array([len(t) for t in tokens])
        data = np.frombuffer(b"".join(tokens), np.uint8)
        ends = np.cumsum(sizes)
        keys = span_hashes(data, ends - sizes, ends)
        order = np.argsort(keys)
        self.keys, self.scores = keys[order], zipf_scores(len(tokens))[order]
        self.sizes = np.unique(sizes).tolist()

    def _forward(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Tokens of each pre-token in its best cut; of equally good cuts the one
        with the shortest last token counts."""
        spans, lengths = SpanHashes(data), ends - starts
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        counts = np.zeros(len(starts), np.int64)
        # For each level the node of every pre-token, and the nodes' scores and token counts.
        nodes = [np.zeros(len(starts), np.int64)]
        best, tokens = [np.zeros(1)], [np.zeros(1, np.int64)]
        for level in range(1, int(lengths.max(initial=0)) + 1):
            live = int(np.searchsorted(-lengths, -level, "right"))
            begin = starts[:live]
            _, one, node = np.unique(spans.of(begin, begin + level), return_index=True,
                                     return_inverse=True)
            score, n = np.full(len(one), -np.inf), np.zeros(len(one), np.int64)
            for size in self.sizes:
                if size > level:
                    break
                key = spans.of(begin[one] + level - size, begin[one] + level)
                at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                hit = np.flatnonzero(self.keys[at] == key)
                before = nodes[level - size][one[hit]]
                total = best[level - size][before] + self.scores[at[hit]]
                better = total > score[hit] + 1e-9
                hit, before = hit[better], before[better]
                score[hit], n[hit] = total[better], tokens[level - size][before] + 1
            nodes.append(node)
            best.append(score)
            tokens.append(n)
            done = int(np.searchsorted(-lengths, -level, "left"))
            counts[done:live] = n[node[done:live]]
            if level > self.sizes[-1]:  # no token reaches back this far
                nodes[level - self.sizes[-1] - 1] = best[level - self.sizes[-1] - 1] = None
        result = np.empty(len(order), np.int64)
        result[order] = counts
        return result

    def count(self, column: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        data, offsets = text_bytes(column)
        if not len(data):
            return np.zeros(len(offsets) - 1, np.int64)
        space = SPACE[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = space[1:] & ~space[:-1]
        cut[offsets] = True
        cut[-1] = False
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        _, one, word = np.unique(span_hashes(data, starts, ends), return_index=True,
                                 return_inverse=True)
        sums = np.concatenate(([0], np.cumsum(self._forward(data, starts[one], ends[one])[word])))
        return np.diff(sums[np.searchsorted(starts, offsets)])


def count_tokens(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens`` to documents: the tokens of the whole text in its most
    probable cut.  A null or empty text has none.  Own columns but the text
    stay, except one with this name, which is replaced."""
    own = [c for c in docs.columns if c not in ("n_tokens", text_col)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = UnigramCounter.of(vocabulary)
        for batch in slices(batches, text_col):
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in own], pa.array(counter.count(batch.column(text_col)))],
                [*own, "n_tokens"])

    schema = docs.select(*own, F.lit(0).cast("bigint").alias("n_tokens")).schema
    return docs.select(*own, F.col(text_col).cast("string")).mapInArrow(count, schema)

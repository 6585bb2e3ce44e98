"""SentencePiece encoding and decoding of whole columns with numpy.

The ids are those of the sentencepiece library for a byte-pair model.  Such an
encoding is the one path through a word on which every two neighbouring pieces
would also come out of merging their own characters.  So a Viterbi search finds
it: a step from one piece to the next scores 0 if the two may stand together
and minus infinity if not.  Words of equal length advance together, one
character at a time; hashes of the substrings that end there are looked up in
the sorted hashes of all pieces, and the maxima leave backpointers.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from skyfeed.llm.id_table import IdTable
from skyfeed.llm.text import mix, ragged, slices, span_hashes, text_bytes

_MARK = "▁"
_FACTOR = 0x9E3779B97F4A7C15
#: Words kept by a worker; beyond it the worker keeps only frequent ones.
MAX_WORDS = 3_000_000
_NEVER = np.iinfo(np.int64).max


def _code_hashes(codes: np.ndarray) -> np.ndarray:
    return mix(codes.astype(np.uint64) + np.uint64(77))


class PieceEncoder:
    """Encodes and decodes Arrow string columns; one instance lives in each
    worker."""

    _loaded: dict[str, PieceEncoder] = {}

    @classmethod
    def of(cls, path: str) -> PieceEncoder:
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        normal = [i for i in range(n) if not (
            model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        pieces = {model.id_to_piece(i): i for i in normal}
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.unknown = n  # a character that is no piece
        # When a piece is merged: earlier for a higher score; characters are there from the start.
        by_score = sorted((p for p in pieces if len(p) > 1), key=lambda p: -model.get_score(pieces[p]))
        self.rank = np.full(n + 1, -1, np.int64)
        self.rank[[pieces[p] for p in by_score]] = np.arange(len(by_score))
        self.left, self.right = np.arange(n + 1), np.arange(n + 1)
        pairs: dict[int, int] = {}
        for piece, i in pieces.items():
            for cut in range(1, len(piece)):
                a, b = pieces.get(piece[:cut]), pieces.get(piece[cut:])
                if a is not None and b is not None:
                    pairs[(a << 32) | b] = self.rank[i]
        self.pairs = np.array(sorted(pairs), np.int64)
        self.pair_rank = np.array([pairs[k] for k in self.pairs.tolist()], np.int64)
        # The last merge of a piece joins the one pair of parts that may stand side by side
        # until the piece itself is merged.
        for length in range(2, max(map(len, pieces)) + 1):  # parts are shorter
            ways = np.array([(i, pieces[p[:c]], pieces[p[c:]]) for p, i in pieces.items()
                             if len(p) == length for c in range(1, length)
                             if p[:c] in pieces and p[c:] in pieces], np.int64).reshape(-1, 3)
            whole, a, b = ways[self._together(ways[:, 1], ways[:, 2], self.rank[ways[:, 0]])].T
            self.left[whole], self.right[whole] = a, b
        self.longest = max(map(len, pieces))
        self.inside = np.array(sorted({(ord(a) << 32) | ord(b) for p in pieces
                                       for a, b in zip(p, p[1:])}), np.int64)
        keys = np.array([self._text_hash(p) for p in pieces], np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(list(pieces.values()))[order]
        raw = [b""] * (n + 1)
        for piece, i in pieces.items():
            raw[i] = piece.replace(_MARK, " ").encode()
        for b, i in enumerate(self.byte_ids.tolist()):
            raw[i] = bytes([b])
        self.raw_size = np.array([len(r) for r in raw])
        self.raw_at = np.cumsum(self.raw_size) - self.raw_size
        self.raw = np.frombuffer(b"".join(raw), np.uint8)
        self.known = IdTable(MAX_WORDS)

    @staticmethod
    def _text_hash(text: str) -> np.uint64:
        codes = _code_hashes(np.array([ord(c) for c in text]))[::-1]
        total = np.uint64(0)
        for k, code in enumerate(codes):
            total = np.uint64((int(total) + int(code) * pow(_FACTOR, k, 1 << 64)) % (1 << 64))
        return total

    def _together(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None
                  ) -> np.ndarray:
        """Whether merging leaves pieces ``a`` and ``b`` apart (up to the merge
        of rank ``until``): undo their merges from the last to the first; at no
        time may the two sides of the border have been the better merge."""
        a, b = a.copy(), b.copy()
        good, active = np.ones(len(a), bool), np.arange(len(a))
        limit = np.full(len(a), _NEVER) if until is None else until.copy()
        while len(active):
            x, y = a[active], b[active]
            key = (x << 32) | y
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            merges = (self.pairs[at] == key) & (self.pair_rank[at] < limit[active])
            good[active[merges]] = False
            active = active[~merges]
            x, y = a[active], b[active]
            rx, ry = self.rank[x], self.rank[y]
            merged = (rx >= 0) | (ry >= 0)
            active, x, y, rx, ry = (v[merged] for v in (active, x, y, rx, ry))
            undo_left = rx > ry
            a[active] = np.where(undo_left, self.right[x], x)
            b[active] = np.where(undo_left, y, self.left[y])
            # Of equal merges the left one comes first.
            limit[active] = np.where(undo_left, rx, ry + 1)
        return good

    def _viterbi(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of equal length (a row of code points each), one word
        after another, and their numbers of ids."""
        n, length = codes.shape
        hashes = _code_hashes(codes)
        last = np.full((length + 1, n), -1)   # the piece that ends here
        back = np.zeros((length + 1, n), np.int64)  # and its length
        for end in range(1, length + 1):
            open_rows = np.arange(n)
            total, factor = np.zeros(n, np.uint64), 1
            for size in range(1, min(end, self.longest) + 1):
                total = total + hashes[open_rows, end - size] * np.uint64(factor)
                factor = factor * _FACTOR % (1 << 64)
                at = np.minimum(np.searchsorted(self.keys, total), len(self.keys) - 1)
                hit = np.flatnonzero(self.keys[at] == total)
                rows, piece = open_rows[hit], self.ids[at[hit]]
                if end > size:
                    before = last[end - size, rows]
                    key, inverse = np.unique((before << 32) | piece, return_inverse=True)
                    fits = self._together(key >> 32, key & 0xFFFFFFFF)[inverse]
                    rows, piece = rows[fits], piece[fits]
                last[end, rows] = piece
                back[end, rows] = size
                going = last[end, open_rows] < 0
                open_rows, total = open_rows[going], total[going]
                if not len(open_rows):
                    break
            none = last[end] < 0
            last[end, none], back[end, none] = self.unknown, 1
        path = np.full((n, length), -1)
        place, every = np.full(n, length), np.arange(n)
        for step in range(length - 1, -1, -1):
            live = place > 0
            path[every[live], step] = last[place[live], every[live]]
            place[live] -= back[place[live], every[live]]
        return path[path >= 0], (path >= 0).sum(1)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, and how many each has.  Where two characters stand side by
        side in no piece, no piece reaches across: words are cut there, and each distinct
        part is encoded once.  So a long text without spaces is no long word."""
        text = "".join(words)
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        word_starts = np.cumsum([0, *map(len, words[:-1])])
        pairs = (codes[:-1] << 32) | codes[1:]
        at = np.minimum(np.searchsorted(self.inside, pairs), len(self.inside) - 1)
        cut = np.append(True, self.inside[at] != pairs)
        cut[word_starts] = True
        starts = np.flatnonzero(cut)
        parts = [text[a:b] for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(text)])]
        number = {part: k for k, part in enumerate(dict.fromkeys(parts))}
        ids, sizes = self._encode_parts(list(number))
        which = np.fromiter(map(number.__getitem__, parts), np.int64, len(parts))
        begins = np.cumsum(sizes) - sizes
        return (ids[ragged(begins[which], sizes[which])],
                np.add.reduceat(sizes[which], np.searchsorted(starts, word_starts)))

    def _encode_parts(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.array([len(w) for w in words])
        sizes, parts = np.zeros(len(words), np.int64), [np.zeros(0, np.int64)] * len(words)
        for length in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == length)
            codes = np.frombuffer("".join(words[r] for r in rows.tolist()).encode("utf-32-le"),
                                  np.uint32).reshape(-1, length)
            ids, counts = self._viterbi(codes)
            for row, part in zip(rows.tolist(), np.split(ids, np.cumsum(counts)[:-1])):
                if (part == self.unknown).any():
                    part = self._with_bytes(words[row], part)
                parts[row], sizes[row] = part, len(part)
        return (np.concatenate(parts) if parts else np.zeros(0, np.int64)), sizes

    def _with_bytes(self, word: str, ids: np.ndarray) -> np.ndarray:
        """Write characters that are no piece as the ids of their bytes."""
        out, at = [], 0
        for i in ids.tolist():
            if i == self.unknown:
                out += self.byte_ids[list(word[at].encode())].tolist()
                at += 1
            else:
                out.append(i)
                at += len(self.raw[self.raw_at[i]:self.raw_at[i] + self.raw_size[i]]
                          .tobytes().decode())
        return np.array(out)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after another, and the offsets of each text
        in them.  A word is a run of spaces and what follows it; no piece reaches
        from one word into the next."""
        data, offsets = text_bytes(column)
        n_texts = len(offsets) - 1
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(n_texts + 1, np.int64)
        space = data == 32
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = space[1:] & ~space[:-1]
        cut[offsets] = True
        cut[-1] = False
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        hashes = span_hashes(data, starts, ends)
        heads = np.zeros(len(data) + 1, bool)
        heads[offsets] = True
        heads = heads[starts]  # a text's first word has one more space in front
        hashes[heads] = mix(hashes[heads] + np.uint64(5))
        keys, first, word = np.unique(hashes, return_index=True, return_inverse=True)
        missing = self.known.missing(keys)
        if missing.any():
            raw, new = data.tobytes(), first[missing]
            ids, sizes = self._encode_words([
                (_MARK if h else "") + raw[a:b].decode().replace(" ", _MARK)
                for a, b, h in zip(starts[new].tolist(), ends[new].tolist(), heads[new].tolist())])
            self.known.add(keys[missing], sizes, ids)
        ids, sizes = self.known.find(keys, word)
        return ids.astype(np.int64), np.concatenate(([0], np.cumsum(sizes)))[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The texts that the ids stand for."""
        sizes = self.raw_size[ids]
        data = self.raw[ragged(self.raw_at[ids], sizes)]
        ends = np.concatenate(([0], np.cumsum(sizes)))[bounds]
        filled = np.diff(bounds) > 0
        keep = np.ones(len(data), bool)
        keep[ends[:-1][filled]] = False  # the space in front of the first word
        ends = np.concatenate(([0], np.cumsum(keep)))[ends]
        return pa.LargeStringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[keep]))


def encode_documents(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text"
                     ) -> DataFrame:
    """doc_id and ids of every whole text.  A null or empty text has no ids; rows
    with equal or null doc_ids all stay.  Other columns are not kept."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.of(model)
        for batch in slices(batches, "text"):
            ids, bounds = encoder.encode(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(
                    pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))],
                ["doc_id", "ids"])

    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                       F.col(text_col).cast("string").alias("text")).mapInArrow(
        encode, "doc_id bigint, ids array<int>")


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """doc_id and text for rows of doc_id and ids; null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.of(model)
        for batch in batches:
            lists = batch.column("ids")
            sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            texts = encoder.decode(lists.flatten().to_numpy(zero_copy_only=False),
                                   np.concatenate(([0], np.cumsum(sizes))).astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), texts.cast(pa.string())],
                                             ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, text string")


def encoding_digests(docs: DataFrame, model: str) -> DataFrame:
    """Encode and decode every whole text: doc_id, n_ids, ids_crc32 (of the ids
    as little-endian unsigned 32-bit) and whether decoding gave the text back."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.of(model)
        for batch in slices(batches, "text"):
            ids, bounds = encoder.encode(batch.column("text"))
            data, offsets = text_bytes(batch.column("text"))
            back, ends = text_bytes(encoder.decode(ids, bounds))
            raw, new = memoryview(data.tobytes()), memoryview(back.tobytes())
            same = [raw[a:b] == new[c:d] for a, b, c, d in zip(
                offsets[:-1].tolist(), offsets[1:].tolist(), ends[:-1].tolist(), ends[1:].tolist())]
            flat = memoryview(ids.astype("<u4").tobytes())
            crcs = [zlib.crc32(flat[4 * a:4 * b]) for a, b in
                    zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(crcs, pa.int64()),
                 pa.array(same, pa.bool_())], ["doc_id", "n_ids", "ids_crc32", "round_trip"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        digest, "doc_id bigint, n_ids bigint, ids_crc32 bigint, round_trip boolean")

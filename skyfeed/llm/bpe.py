"""Token ids of whole columns of text under a byte-level BPE vocabulary.

The ids are those of ``Tokenizer.encode(text, add_special_tokens=False)``.  A
text is cut in front of every run of white space, where no token can reach
across; each distinct part is encoded once by the tokenizers library and then
looked up by its hash, so frequent words cost no more than a table look-up.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from skyfeed.llm.id_table import IdTable
from skyfeed.llm.text import SPACE, span_hashes, text_bytes

#: Parts kept by a worker; beyond it the worker keeps only frequent ones.
MAX_PARTS = 3_000_000

#: How a byte-level vocabulary splits text before merging.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space outside ASCII, which can join a run of ASCII white space.
_WIDE_SPACE = regex.compile("[%s]" % "".join(map(chr, (
    0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the folder that the variable
    TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in the vocabulary file: printable
    bytes stand for themselves, the others follow from code point 256."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(rest)}


class BpeEncoder:
    """Encodes Arrow string columns; one instance lives in each worker."""

    _loaded: dict[tuple[str, bool], BpeEncoder] = {}

    @classmethod
    def of(cls, path: str, plain: bool = False) -> BpeEncoder:
        """``plain`` takes the text of a special token as any other text."""
        if (path, plain) not in cls._loaded:
            cls._loaded[path, plain] = cls(path, plain)
        return cls._loaded[path, plain]

    def __init__(self, path: str, plain: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        self.special = [] if plain else [
            t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = _byte_letters()
        self.known = IdTable(MAX_PARTS)

    def _encode_part(self, part: bytes) -> list[int]:
        tokenize, letters = self.tokenizer.model.tokenize, self.letters
        return [t.id for piece in SPLIT.findall(part.decode())
                for t in tokenize(piece.encode().decode("latin-1").translate(letters))]

    def _learn(self, keys: np.ndarray, parts: list[bytes]) -> None:
        found = [self._encode_part(p) for p in parts]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for f in found for i in f), np.uint32, int(sizes.sum()))
        self.known.add(keys, sizes, flat)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after another, and the offsets of each text
        in them (one more than texts)."""
        data, offsets = text_bytes(column)
        n_texts = len(offsets) - 1
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(n_texts + 1, np.int64)
        space = SPACE[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = space[1:] & ~space[:-1]
        cut[offsets] = True
        cut[-1] = False
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        keys, first, part = np.unique(span_hashes(data, starts, ends),
                                      return_index=True, return_inverse=True)
        missing = self.known.missing(keys)
        if missing.any():
            raw = data.tobytes()
            new = first[missing]
            self._learn(keys[missing], [raw[a:b] for a, b in
                                        zip(starts[new].tolist(), ends[new].tolist())])
        ids, sizes = self.known.find(keys, part)
        ends_of_parts = np.concatenate(([0], np.cumsum(sizes)))
        bounds = ends_of_parts[np.searchsorted(starts, offsets)]
        return self._mend(column, data, ids, bounds)

    def _mend(self, column: pa.Array, data: np.ndarray, ids: np.ndarray,
              bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts whole where a cut may be wrong: those with white space
        outside ASCII or with the text of a special token."""
        raw = data.tobytes()
        odd = _WIDE_SPACE.search(raw.decode()) or any(s.encode() in raw for s in self.special)
        if not odd:
            return ids, bounds
        parts, sizes = [], np.diff(bounds)
        for k, text in enumerate(column.to_pylist()):
            if text and (_WIDE_SPACE.search(text) or any(s in text for s in self.special)):
                parts.append(np.array(self.tokenizer.encode(
                    text, add_special_tokens=False).ids, np.uint32))
                sizes[k] = len(parts[-1])
            else:
                parts.append(ids[bounds[k]:bounds[k + 1]])
        return np.concatenate(parts), np.concatenate(([0], np.cumsum(sizes)))


def token_bytes(path: str) -> list[bytes]:
    """The bytes of every token id of the vocabulary."""
    vocabulary = Tokenizer.from_file(path).get_vocab()
    byte_of = {ord(letter): b for b, letter in _byte_letters().items()}
    found = [b""] * (max(vocabulary.values()) + 1)
    for letters, i in vocabulary.items():
        found[i] = bytes(byte_of[ord(c)] for c in letters) if all(
            ord(c) in byte_of for c in letters) else letters.encode()
    return found


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int
             ) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to every text's ids."""
    closed = np.insert(ids, bounds[1:], end_id)
    return closed, bounds + np.arange(len(bounds))

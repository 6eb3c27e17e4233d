"""Token ids of whole texts, by a word-level vocabulary file of the ``tokenizers`` library.

The vocabulary's tokenizer never joins characters across white space, and texts repeat their words,
so each task encodes a word once and afterwards only looks it up. The ids are those that the
tokenizer gives for the whole text.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from tablelearn.llm.texts import LOWER, SPACE, Names, flat_bytes

VOCABULARY = "word_bpe_49k.json"
#: Words that a task remembers at most; beyond them it starts afresh.
MOST_WORDS = 3_000_000

_LETTER = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")) | (np.arange(256) > 127)
_encoders: dict[str, WordEncoder] = {}


def vocabulary_path(folder: str | None = None) -> str:
    """Path of the vocabulary file in ``folder``, by default that of the variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file, one for each Python worker."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


class WordEncoder:
    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def encode(self, column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and the offsets between which each text's ids stand."""
        data, offsets = flat_bytes(column)
        whole = self._unsafe_texts(data, offsets)
        start, end = self._pieces(data, offsets)
        names = Names(LOWER[data]).of(start, end)
        distinct, first, which = np.unique(names, return_index=True, return_inverse=True)
        row = self._rows(distinct, data, start[first], end[first])
        count = self.count[row][which]
        stops = np.concatenate([[0], np.cumsum(count)])
        ids = self.pool[np.repeat(self.at[row][which] - stops[:-1], count) + np.arange(stops[-1])]
        bounds = stops[np.searchsorted(start, offsets)]
        return self._replaced(ids, bounds, data, offsets, whole) if len(whole) else (ids, bounds)

    def _unsafe_texts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Texts with "<|", which may begin a special token: they are encoded as a whole."""
        hits = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))
        return np.unique(np.searchsorted(offsets, hits, "right") - 1)

    def _pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the pieces to encode: words between white space, cut further between
        letters and other characters where no rule of the tokenizer reaches across the cut."""
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        space, letter = SPACE[data], _LETTER[data]
        new = np.zeros(len(data) + 1, bool)
        new[offsets] = True
        solid = ~space
        begins = solid.copy()
        begins[1:] &= space[:-1] | new[1:-1]
        # Apostrophes join letters, and beyond the Latin-1 letters characters may be signs or marks.
        odd = (data == ord("'")) | (data > 0xC3)
        odd |= (data > 0x7F) & (data < 0xC3) & (np.concatenate([[0], data[:-1]]) != 0xC3)
        odd |= ((data == 0x97) | (data == 0xB7)) & (np.concatenate([[0], data[:-1]]) == 0xC3)
        word = np.cumsum(begins)
        keep = np.zeros(word[-1] + 1, bool)
        keep[word[odd & solid]] = True
        begins[1:] |= solid[1:] & solid[:-1] & (letter[1:] != letter[:-1]) & ~keep[word[1:]]
        start = np.flatnonzero(begins)
        ends = np.concatenate([space[1:] | begins[1:] | new[1:-1], [True]]) & solid
        return start, np.flatnonzero(ends) + 1

    def _rows(self, names: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Rows of the sorted distinct ``names`` in the memory, after encoding those not yet there."""
        if len(self.known) > MOST_WORDS:
            self._forget()
        row = np.searchsorted(self.known, names)
        new = np.ones(len(names), bool)
        inside = row < len(self.known)
        new[inside] = self.known[row[inside]] != names[inside]
        if new.any():
            raw = data.tobytes()
            words = [raw[a:b].decode("utf-8", "replace") for a, b in zip(start[new].tolist(), end[new].tolist())]
            ids = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            count = np.fromiter(map(len, ids), np.int64, len(ids))
            at = len(self.pool) + np.concatenate([[0], np.cumsum(count)[:-1]]).astype(np.int64)
            self.pool = np.concatenate([self.pool, np.fromiter((i for x in ids for i in x), np.uint32, count.sum())])
            place = row[new]
            self.known = np.insert(self.known, place, names[new])
            self.at = np.insert(self.at, place, at)
            self.count = np.insert(self.count, place, count)
            row = np.searchsorted(self.known, names)
        return row

    def _replaced(self, ids, bounds, data, offsets, texts) -> tuple[np.ndarray, np.ndarray]:
        """The same ids with those of some texts encoded as a whole."""
        parts = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        for i in texts.tolist():
            text = data[offsets[i] : offsets[i + 1]].tobytes().decode("utf-8", "replace")
            parts[i] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(x) for x in parts])])

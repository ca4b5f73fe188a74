"""Token ids of whole texts, with each distinct word encoded once.

The tokenizer drops white space, and it always parts letters from punctuation marks. A
text's ids are therefore the ids of such units in their order. Units repeat, which a
memo of recent ones uses: encoding a unit costs a hundred times what looking it up does.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa

from playmart.llm.words import LOWER, WHITE, find_words, text_bytes

_SLOTS, _WIDTH = 21, 8
_WHITE, _LETTER, _MARK, _OTHER = range(4)

_KIND = np.full(256, _OTHER, np.uint8)
_KIND[WHITE] = _WHITE
_KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = _LETTER
_KIND[[x for x in range(0x21, 0x7F) if not chr(x).isalnum() and chr(x) != "'"]] = _MARK


def default_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _within(counts: np.ndarray) -> np.ndarray:
    """0 to count - 1 for each count, end to end."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


class WordEncoder:
    """Encodes with a tokenizer file that lower-cases, drops white space, parts letters
    from punctuation marks and ends the last id of each such part with `</w>`."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for word, i in vocabulary.items() if word.endswith("</w>")]] = True
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.keys = np.zeros(1 << _SLOTS, np.uint64)
        self.lengths = np.zeros(1 << _SLOTS, np.uint8)
        self.ids = np.zeros((1 << _SLOTS, _WIDTH), np.uint16)

    def _encode_each(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = self.tokenizer.encode_batch_fast([x.decode("utf-8", "replace") for x in texts], add_special_tokens=False)
        ids = [x.ids for x in found]
        return np.array([i for x in ids for i in x], np.int64), np.array([len(x) for x in ids], np.int64)

    def _encode_plain(self, units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """As `_encode_each`, for units of letters only or marks only, many in a call."""
        lines = [b" ".join(units[k : k + 512]).decode() for k in range(0, len(units), 512)]
        ids = np.array([i for x in self.tokenizer.encode_batch_fast(lines, add_special_tokens=False) for i in x.ids], np.int64)
        ends = np.flatnonzero(self.ends[ids])
        return (ids, np.diff(np.r_[-1, ends])) if len(ends) == len(units) else self._encode_each(units)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows, end to end, and each row's offsets (rows + 1)."""
        data, offsets = text_bytes(texts)
        whole = data.tobytes()
        if any(x in whole for x in self.special):  # a text may spell a special token
            ids, counts = self._encode_each([whole[a:b] for a, b in zip(offsets[:-1], offsets[1:])])
            return ids.astype(np.uint16), np.r_[0, np.cumsum(counts)]
        data = LOWER[data]
        kind = _KIND[data]
        latin = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7))  # U+00C0 to U+00FF but for two signs
        kind[latin] = kind[latin + 1] = _LETTER
        cuts = np.zeros(len(data) + 1, bool)
        cuts[1:-1] = (kind[1:] ^ kind[:-1]) == (_LETTER ^ _MARK)
        cuts[1:-1] &= (kind[1:] != _WHITE) & (kind[:-1] != _WHITE)
        units = find_words(data, offsets, ~WHITE, cuts=cuts)
        slot = (units.hash >> np.uint64(64 - _SLOTS)).astype(np.int64)
        known = self.keys[slot] == units.hash
        counts = self.lengths[slot].astype(np.int64)
        missing = np.flatnonzero(~known)
        if len(missing):
            hashes, first, which = np.unique(units.hash[missing], return_index=True, return_inverse=True)
            start, end = units.start[missing[first]], units.end[missing[first]]
            mixed = np.r_[0, np.cumsum(kind == _OTHER, dtype=np.int32)]
            order = np.argsort(mixed[end] > mixed[start], kind="stable")
            plain = int((mixed[end] == mixed[start]).sum())
            view = data.tobytes()
            found = [view[a:b] for a, b in zip(start[order].tolist(), end[order].tolist())]
            new, sizes = (np.concatenate(x) for x in zip(self._encode_plain(found[:plain]), self._encode_each(found[plain:])))
            lengths, begins = np.empty_like(sizes), np.empty_like(sizes)
            lengths[order], begins[order] = sizes, np.cumsum(sizes) - sizes
            counts[missing] = lengths[which]
        out = np.r_[0, np.cumsum(counts)]
        ids = np.empty(out[-1], np.uint16)
        hits = np.flatnonzero(known)
        for k in range(_WIDTH):
            hits = hits[counts[hits] > k]
            ids[out[hits] + k] = self.ids[slot[hits], k]
        if len(missing):
            width = counts[missing]
            within = _within(width)
            ids[np.repeat(out[missing], width) + within] = new[np.repeat(begins[which], width) + within]
            keep = np.flatnonzero(lengths <= _WIDTH)
            at, last = np.unique((hashes[keep] >> np.uint64(64 - _SLOTS)).astype(np.int64), return_index=True)  # of units that share a slot, one stays
            keep = keep[last]
            self.keys[at], self.lengths[at] = hashes[keep], lengths[keep]
            within = _within(lengths[keep])
            self.ids[np.repeat(at, lengths[keep]), within] = new[np.repeat(begins[keep], lengths[keep]) + within]
        return ids, out[units.first]


@functools.cache
def encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker and vocabulary file."""
    return WordEncoder(path)

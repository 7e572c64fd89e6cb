"""Encoding whole texts with a public byte-level BPE tokenizer, one task at a time.

Byte-level BPE never merges across a single space between two visible
characters, so a text encodes as the pieces between such spaces do. Most
pieces repeat, so each one is handed to the tokenizer once per worker and its ids are
remembered under a 64-bit hash. NumPy finds the pieces of many texts at once and puts their ids together.
The name of a special token in a text becomes that token, as the tokenizers library does by default.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from retailpulse.llm.text import hash_parts

# White space other than the ASCII kinds from tab to carriage return and the space, as UTF-8.
OTHER_SPACE = re.compile(
    rb"[\x1c-\x1f]|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
FEWEST_SLOTS, MOST_SLOTS = 1 << 16, 1 << 22  # of the table of known pieces, at most about 90 MB with their ids
JOINED_PIECES = 100


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Encoder:
    """Token ids of texts as little-endian unsigned 32-bit integers."""

    def __init__(self, content: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        # Each letter of a token's name stands for one byte.
        size = self.tokenizer.get_vocab_size()
        self.token_bytes = np.array([len(self.tokenizer.id_to_token(i)) for i in range(size)])
        self.forget()

    def forget(self) -> None:
        self.pieces, self.used = 0, 0
        self.kept = np.zeros(FEWEST_SLOTS, "<u4")  # ids of the known pieces, as many as ``used``
        self.clear(FEWEST_SLOTS)

    def clear(self, slots: int) -> None:
        self.known = np.zeros(slots, np.uint64)  # hashes, each at its slot or behind it; 0 is a free slot
        self.first, self.count = np.zeros(slots, np.int32), np.zeros(slots, np.int32)  # where a piece's ids lie in ``kept``

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The slot of each hash, a free one if it isn't known, and whether it is."""
        last = len(self.known) - 1
        at = (hashes >> np.uint64(32)).astype(np.int64) & last
        found = self.known[at]
        seen = found == hashes
        left = np.flatnonzero(~seen & (found != 0))
        while len(left):
            at[left] = at[left] + 1 & last
            found = self.known[at[left]]
            seen[left] = found == hashes[left]
            left = left[~seen[left] & (found != 0)]
        return at, seen

    def remember(self, hashes: np.ndarray, first: np.ndarray, count: np.ndarray) -> None:
        """Give each new hash a slot."""
        left = np.arange(len(hashes))
        while len(left):
            at, _ = self.places(hashes[left])
            self.known[at] = hashes[left]
            own = self.known[at] == hashes[left]  # others wanted the same slot and look for the next one
            self.first[at[own]], self.count[at[own]] = first[left[own]], count[left[own]]
            left = left[~own]

    def make_room(self, pieces: int) -> None:
        """Keep a third of the slots free with so many more ``pieces``; a table that would get too large starts anew."""
        slots = len(self.known)
        while 3 * (self.pieces + pieces) > 2 * slots:
            slots *= 2
        if slots > max(MOST_SLOTS, len(self.known)) and self.pieces:
            self.forget()
            self.make_room(pieces)
        elif slots > len(self.known):
            old = self.known != 0
            known, first, count = self.known[old], self.first[old], self.count[old]
            self.clear(slots)
            self.remember(known, first, count)

    def learn(self, pieces: pa.Array, hashes: np.ndarray) -> None:
        """Encode new pieces; those behind a space go to the tokenizer side by side, as they would stand in a text.

        The tokens' lengths tell where each piece ends.
        """
        _, offsets, data = pieces.buffers()
        bounds = np.frombuffer(offsets, np.int32)[pieces.offset : pieces.offset + len(pieces) + 1]
        raw, sizes = np.frombuffer(data, np.uint8), np.diff(bounds)
        second = raw[np.minimum(bounds[:-1] + 1, len(raw) - 1)]
        inner = (raw[bounds[:-1]] == 32) & (sizes > 1) & (second > 32)
        together = pieces.filter(pa.array(inner)).to_pylist()
        groups = [b"".join(together[i : i + JOINED_PIECES]) for i in range(0, len(together), JOINED_PIECES)]
        ids = np.array([*chain.from_iterable(self.ids(groups))], dtype="<u4")
        ends = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum(sizes[inner]), side="right")
        alone = self.ids(pieces.filter(pa.array(~inner)).to_pylist())
        count = np.concatenate([np.diff(ends, prepend=0), np.array(list(map(len, alone)), dtype=np.int64)])
        ids = np.concatenate([ids, np.array([*chain.from_iterable(alone)], dtype="<u4")])
        first, last = self.used, self.used + len(ids)
        if last > len(self.kept):
            self.kept = np.concatenate([self.kept[:first], np.zeros(last - first + last // 2, "<u4")])
        self.kept[first:last], self.used = ids, last
        self.remember(np.concatenate([hashes[inner], hashes[~inner]]), first + np.cumsum(count) - count, count)
        self.pieces += len(hashes)

    def ids(self, pieces: list[bytes]) -> list[list[int]]:
        texts = [piece.decode() for piece in pieces]
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text, none of them missing."""
        texts = texts.cast(pa.large_string())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        low, high = int(bounds[0]), int(bounds[-1])
        if low == high:
            return [b""] * len(texts)
        raw, bounds = np.frombuffer(data, dtype=np.uint8)[low:high], bounds - low

        white = (raw == 32) | ((raw >= 9) & (raw <= 13))
        for found in OTHER_SPACE.finditer(raw.data):
            white[found.start() : found.end()] = True
        cut = np.zeros(len(raw) + 1, dtype=bool)
        cut[1 : len(raw) - 1] = (raw[1:-1] == 32) & ~white[:-2] & ~white[2:]
        cut[bounds[1:] - 1] = False  # a space at a text's end belongs to its last piece
        cut[bounds] = True
        starts = np.flatnonzero(cut).astype(np.int32)  # and the end of the last piece

        hashes = hash_parts(raw, starts[:-1]) | np.uint64(1)
        at, seen = self.places(hashes)
        if not seen.all():
            unseen = np.flatnonzero(~seen)
            new = unseen[np.unique(hashes[unseen], return_index=True)[1]]
            before = self.known
            self.make_room(len(new))
            if self.known is not before:  # all have moved, or are forgotten
                return self.encode(texts)
            pieces = pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(raw)])
            self.learn(pieces.take(pa.array(new)), hashes[new])
            at[unseen], _ = self.places(hashes[unseen])
        counts = self.count[at]
        ends = np.cumsum(counts)
        ids = self.kept[np.repeat(self.first[at] - (ends - counts), counts) + np.arange(ends[-1])].tobytes()
        texts_end = (4 * np.concatenate([[0], ends])[np.searchsorted(starts, bounds)]).tolist()
        return [ids[first:last] for first, last in zip(texts_end, texts_end[1:])]


@lru_cache(maxsize=2)
def encoder(content: str) -> Encoder:
    """The worker's encoder for a tokenizer file's content; later tasks of the worker reuse it."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    return Encoder(content)

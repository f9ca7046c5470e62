"""Token ids of many texts, encoding each distinct stretch of text once.

A byte-level BPE vocabulary whose split pattern attaches one leading space to a word always
starts a new piece at a single white-space character between two visible ones. Texts can
therefore be cut there, and equal stretches have equal ids wherever they stand. Stretches are
found with numpy; only those not seen before are encoded.

The vocabulary comes from a ``tokenizers`` file. It is run by ``tiktoken``, which gives the same
ids for byte-level vocabularies whose ids follow the order of merges, in a fraction of the time.
"""

from __future__ import annotations

import json
from itertools import chain

import numpy as np
import tiktoken

from sparkfold.llm.text_batches import IS_SPACE, Texts, span_hashes

# First bytes of the characters beyond ASCII that count as white space (U+0085, U+00A0, U+1680,
# U+2000 to U+205F, U+3000). Texts are never cut beside a character that begins with one of them.
WIDE_SPACE_LEADS = np.zeros(256, bool)
WIDE_SPACE_LEADS[[0xC2, 0xE1, 0xE2, 0xE3]] = True


def stretches(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Start of every stretch of a block, and for each text the index of its first one."""
    data, n = texts.data, len(texts.data)
    space, lead = IS_SPACE[data], WIDE_SPACE_LEADS[data]
    plain = ~space
    after = np.zeros(n, bool)
    after[:-1] = plain[1:] & ~lead[1:]
    before = np.zeros(n, bool)
    before[1:] = plain[:-1]
    before[2:] &= ~lead[:-2] | (data[1:-1] < 0x80)
    before[3:] &= ~lead[:-3] | (data[1:-2] < 0x80) | (data[2:-1] < 0x80)
    cut = space & before & after & ((data == 32) | (data == 10))
    starts = np.zeros(n + 1, bool)
    starts[:-1] = cut
    starts[1:] |= cut & (data == 10)  # a lone line feed is a piece of its own
    starts[texts.offsets] = True
    starts = np.flatnonzero(starts[:-1])
    return starts, np.searchsorted(starts, texts.offsets)


# How a byte-level vocabulary splits text before merging bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary: itself if printable, else one from U+0100 on."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def encoding_of(tokenizer_json: str) -> tiktoken.Encoding:
    """The encoding that a byte-level BPE file of the ``tokenizers`` library describes."""
    content = json.loads(tokenizer_json)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    letters = byte_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items()
             if token not in special}
    return tiktoken.Encoding("corpus", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)


class IdCache:
    """Encodes blocks of texts and remembers the ids of about ``max_entries`` stretches."""

    def __init__(self, tokenizer_json: str, max_entries: int = 1_000_000):
        self.encoding, self.max_entries = encoding_of(tokenizer_json), max_entries
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, keys: np.ndarray, stretches_text: list[str]) -> None:
        encoded = [self.encoding.encode(s, allowed_special="all", disallowed_special=()) for s in stretches_text]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(encoded), np.uint32, sizes.sum())])
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.starts, self.sizes = np.insert(self.starts, at, starts), np.insert(self.sizes, at, sizes)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's begin."""
        starts, offsets = stretches(texts)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(texts.offsets), np.int64)
        ends = np.append(starts[1:], len(texts.data))
        distinct, first, which = np.unique(span_hashes(texts.data, starts, ends),
                                           return_index=True, return_inverse=True)
        if len(self.keys) > self.max_entries:
            self._forget()
        new = np.flatnonzero(~np.isin(distinct, self.keys, assume_unique=True))
        if len(new):
            data = texts.data.tobytes()
            self._learn(distinct[new], [data[a:b].decode() for a, b in
                                        zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
        at = np.searchsorted(self.keys, distinct)[which]
        sizes = self.sizes[at]
        sums = np.concatenate([[0], np.cumsum(sizes)])
        index = np.repeat(self.starts[at] - sums[:-1], sizes) + np.arange(sums[-1])
        return self.ids[index], sums[offsets]

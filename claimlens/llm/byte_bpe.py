"""Byte-level BPE encoding by replaying merges over a vocabulary, and decoding.

Texts are cut into words by the tokenizer's split pattern and each distinct word is
encoded once.  All new words of a block are encoded together: an inverted index leads
from each merge to the word positions where it applies, merges are taken in rank
order, and a merge touches only its neighbours' entries.  Ids equal those of encoding
each word alone, smallest rank first and leftmost among equals.

Null and empty texts have no ids.  Texts holding special-token strings are ordinary text.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from claimlens.llm.documents import slices, texts

#: The split pattern published with the rank files.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words and stretches a worker remembers before it starts afresh.
CACHED_WORDS = 700_000
#: Bytes of distinct words that are encoded together.
BLOCK_BYTES = 500_000
BLOCK_ROWS = 512


class Merges(dict):
    """Id of the token that two ids merge into, or -1; remembers what it was asked."""

    def __init__(self, ranks: dict[bytes, int], tokens: dict[int, bytes]) -> None:
        self.ranks, self.tokens = ranks, tokens

    def __missing__(self, pair: tuple[int, int]) -> int:
        if len(self) > 2_000_000:
            self.clear()
        rank = self[pair] = self.ranks.get(self.tokens[pair[0]] + self.tokens[pair[1]], -1)
        return rank


class MergeReplay:
    """The merges of a rank file, applied to many distinct words at once."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.merges = Merges(ranks, self.tokens)
        every = [bytes([b]) for b in range(256)]
        self.byte_ids = np.array([ranks[b] for b in every])
        #: The merge of each two bytes, or -1.
        self.byte_merges = np.array([[ranks.get(a + b, -1) for b in every] for a in every])

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Little-endian 32-bit ids of each word."""
        found = list(map(self.ranks.get, words))
        merged = iter(self._merge([word for word, whole in zip(words, found, strict=True) if whole is None]))
        return [next(merged) if whole is None else whole.to_bytes(4, "little") for whole in found]

    def _merge(self, words: list[bytes]) -> list[bytes]:
        text = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        if not len(text):
            return [b""] * len(words)
        last = np.zeros(len(text), bool)
        last[ends[ends > 0] - 1] = True
        first = np.roll(last, 1)
        at = np.arange(len(text))
        ids = self.byte_ids[text].tolist()
        following, before = np.where(last, -1, at + 1).tolist(), np.where(first, -1, at - 1).tolist()
        ranks = np.where(last[:-1], -1, self.byte_merges[text[:-1], text[1:]])
        open_pairs = np.flatnonzero(ranks >= 0)
        open_pairs = open_pairs[np.argsort(ranks[open_pairs], kind="stable")]
        queue, starts = np.unique(ranks[open_pairs], return_index=True)
        queue = queue.tolist()  # in order, as a heap may be
        places = {rank: part.tolist() for rank, part in zip(queue, np.split(open_pairs, starts[1:]), strict=False)}
        merges = self.merges

        def enter(rank: int, i: int) -> None:
            if rank in places:
                places[rank].append(i)
            else:
                places[rank] = [i]
                heappush(queue, rank)

        while queue:
            rank = heappop(queue)
            waiting, word_end = [], -1
            for i in sorted(places.pop(rank, ())):
                j = following[i]
                if j < 0 or merges[ids[i], ids[j]] != rank:
                    continue  # a neighbour's merge has used one of the two up
                if i <= word_end:
                    waiting.append(i)
                    continue
                after, prior = following[j], before[i]
                ids[i], ids[j], following[i], following[j] = rank, -1, after, -1
                smaller = False
                if after >= 0:
                    before[after] = i
                    found = merges[rank, ids[after]]
                    if found >= 0:
                        enter(found, i)
                        smaller = found < rank
                if prior >= 0:
                    found = merges[ids[prior], rank]
                    if found >= 0:
                        enter(found, prior)
                        smaller = smaller or found < rank
                if smaller:
                    # A smaller merge has come up: it goes first in the rest of this word.
                    word_end = i
                    while following[word_end] >= 0:
                        word_end = following[word_end]
            for i in waiting:
                enter(rank, i)
        merged = np.array(ids)
        left = merged >= 0
        packed = merged[left].astype("<u4").tobytes()
        cuts = [0, *(4 * np.cumsum(left)[ends - 1] * (ends > 0)).tolist()]
        return [packed[a:b] for a, b in pairwise(cuts)]


class ByteBpe:
    """Encoder and decoder of one rank file; remembers the ids of frequent words."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, map(bytes.strip, lines)))}
        self.replay = MergeReplay(ranks)
        self.pattern = regex.compile(pattern)
        # A match never runs from a word into the white space after it, so texts can be cut before " x".
        self.stretch = re.compile(r"(?= \S)")
        self.words: dict[str, bytes] = {}
        self.stretches: dict[str, bytes] = {}

    def _learn(self, stretches: set[str]) -> None:
        """Encode all words of ``stretches`` that are not remembered, block by block."""
        cut = {stretch: self.pattern.findall(stretch) for stretch in stretches}
        block: list[str] = []
        size = 0
        new = {word for words in cut.values() for word in words if word not in self.words}
        for word in [*new, None]:
            if word is None or size >= BLOCK_BYTES:
                self.words.update(zip(block, self.replay.encode([w.encode() for w in block]), strict=True))
                block, size = [], 0
            if word is not None:
                block.append(word)
                size += len(word)
        for stretch, words in cut.items():
            self.stretches[stretch] = b"".join(map(self.words.__getitem__, words))

    def encode_all(self, bodies: list[str]) -> Iterator[bytes]:
        """Little-endian 32-bit ids of each text."""
        if len(self.stretches) > CACHED_WORDS:
            self.stretches.clear()
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        cut = [self.stretch.split(body) for body in bodies]
        known = self.stretches
        self._learn(set().union(*cut).difference(known))
        for stretches in cut:
            yield b"".join(map(known.__getitem__, stretches))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that little-endian 32-bit ids stand for."""
        return b"".join(map(self.replay.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """The rank file at ``path``, read once by each worker."""
    return ByteBpe(path)


def encode_and_decode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256, ids`` for every row.

    ``ids`` holds little-endian 32-bit token ids.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(ranks_path)
        for doc_ids, bodies in slices(batches, BLOCK_ROWS):
            encoded = list(bpe.encode_all([body.decode() for body in bodies]))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(doc_ids, pa.int64()),
                    pa.array([len(ids) // 4 for ids in encoded], pa.int64()),
                    pa.array([sha256(ids).hexdigest() for ids in encoded]),
                    pa.array([sha256(bpe.decode(ids)).hexdigest() for ids in encoded]),
                    pa.array(encoded, pa.binary()),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"],
            )

    return texts(docs).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, ids binary"
    )

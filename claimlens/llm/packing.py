"""Packing tokenised documents into fixed-length training sequences.

Bounded-space online packing: each task keeps a fixed number of open sequences.  A
document's full-length stretches become sequences of their own; the rest goes whole
into the open sequence it fits best.  When it fits none, the fullest is closed and a
new one is opened.  Sequences still open at the end of the tasks are merged, by the
same rule, over ever fewer tasks until one task holds the last few.

Null and empty texts are one piece holding only the end token.  Rows repeating an id
are packed as documents of their own.  An empty table gives no pieces.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, chain
from unicodedata import is_normalized
from zlib import crc32

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimlens.llm.documents import slices, stored, texts

END_TOKEN = 2
#: Words and word parts whose ids a worker remembers before it starts afresh.
CACHED_WORDS = 400_000
#: Letters that stand for bytes without a visible Latin-1 character in byte-level vocabularies: those from U+0100 on, in order.
BYTE_LETTERS = {
    byte: 256 + k for k, byte in enumerate(b for b in range(256) if not (32 < b < 127 or 160 < b < 256 and b != 173))
}
#: Within a word, only white space that is not ASCII, or that only Unicode counts as such.
WHITE_SPACE = re.compile(r"\s")
#: Leftovers of this many tasks are merged by one task of the next round.
MERGE_TASKS = 32

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, open boolean"


class WordTokenizer:
    """A ``tokenizers`` model applied word by word, remembering the ids of frequent words.

    Right for byte-level models that lower-case first, drop white space and split letters from
    marks: then no token spans two words, and the ids of a text are those of its words in order.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.special = re.compile("|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()))
        self.id_bytes = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        ids = b"".join([self.id_bytes[token.id] for token in self.tokenizer.model.tokenize(part)])
        if len(self.parts) >= CACHED_WORDS:
            self.parts.clear()
        self.parts[part] = ids
        return ids

    def _learn(self, words: list[bytes]) -> None:
        """Remember the ids of ``words``."""
        known, others = self.parts, []
        for word in words:
            text = word.decode()
            # Letters that the tokenizer leaves as they are, and marks after them, are one part each.
            letters = text.rstrip(string.punctuation)
            marks = text[len(letters) :]
            if not letters or letters.isalpha() and (
                letters.isascii() or letters == letters.lower() and is_normalized("NFC", letters)
            ):
                if not letters.isascii():
                    letters = letters.encode().decode("latin-1").translate(BYTE_LETTERS)
                parts = [part for part in (letters, marks) if part]
                self.words[word] = b"".join([known.get(part) or self._part(part) for part in parts])
            elif WHITE_SPACE.search(text):
                self._learn_split([word])  # the tokenizer splits it, or drops it
            else:
                others.append(word)
        if others:
            self._learn_split(others)

    def _learn_split(self, words: list[bytes]) -> None:
        """Remember the ids of ``words``, normalised and split by the tokenizer in one go."""
        text = self.tokenizer.normalizer.normalize_str(b" ".join(words).decode())
        ends = list(accumulate(len(word) + 1 for word in text.split(" ")))
        if len(words) == 1:
            ends = [len(text) + 1]
        pieces, known = self.tokenizer.pre_tokenizer.pre_tokenize_str(text), self.parts
        at, n = 0, len(pieces)
        for word, end in zip(words, ends, strict=True):
            first = at
            while at < n and pieces[at][1][0] < end:
                at += 1
            self.words[word] = b"".join([known.get(part) or self._part(part) for part, _ in pieces[first:at]])

    def encode_all(self, bodies: list[bytes]) -> Iterator[bytes]:
        """Little-endian 32-bit ids of each UTF-8 text."""
        if len(self.words) >= CACHED_WORDS:
            self.words.clear()
        known, cut = self.words, [body.lower().split() for body in bodies]
        if new := [*set(chain.from_iterable(cut)).difference(known)]:
            self._learn(new)
        for body, words in zip(bodies, cut, strict=True):
            if b"<|" in body and self.special.search(body.decode()):
                ids = self.tokenizer.encode(body.decode(), add_special_tokens=False).ids
                yield b"".join([self.id_bytes[i] for i in ids])
            else:
                yield b"".join(map(known.__getitem__, words))


@lru_cache(maxsize=2)
def _word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


class OpenSequences:
    """A fixed number of open sequences of one task; a closed one is returned as rows."""

    def __init__(self, capacity: int, width: int, first_id: int) -> None:
        self.capacity, self.width, self.next_id = capacity, width, first_id
        self.open: list[tuple[int, list[tuple]]] = []

    def rows(self, pieces: list[tuple], still_open: bool = False) -> list[tuple]:
        """``pieces`` laid out one after the other in a new sequence."""
        out, offset = [], 0
        for piece in pieces:
            out.append((*piece, self.next_id, offset, still_open))
            offset += piece[2]
        self.next_id += 1
        return out

    def place(self, pieces: list[tuple], length: int) -> list[tuple]:
        """Put ``pieces`` into the fullest sequence with room; return what had to be closed."""
        fits = [k for k, (used, _) in enumerate(self.open) if used + length <= self.width]
        closed: list[tuple] = []
        if fits:
            k = max(fits, key=lambda i: self.open[i][0])
            used, held = self.open.pop(k)
            pieces, length = held + pieces, used + length
        elif len(self.open) >= self.capacity:
            k = max(range(len(self.open)), key=lambda i: self.open[i][0])
            closed = self.rows(self.open.pop(k)[1])
        if length == self.width:
            return closed + self.rows(pieces)
        self.open.append((length, pieces))
        return closed

    def finish(self, last: bool) -> list[tuple]:
        """Pack the pieces of all open sequences anew, longest first; what stays short is left open unless ``last``."""
        pieces = sorted((p for _, held in self.open for p in held), key=lambda p: -p[2])
        self.open, done = [], []
        for piece in pieces:
            done += self.place([piece], piece[2])
        for used, held in self.open:
            done += self.rows(held, still_open=not last and used < self.width)
        self.open = []
        return done


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in PIECES.split(", ")]
    kinds = [pa.int64()] * 7 + [pa.bool_()]
    columns = list(zip(*rows, strict=True)) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def _pieces(doc_id: int, ids: bytes, width: int) -> list[tuple]:
    """Full-length stretches of a document and its rest, as (doc_id, start, length, crc32, doc_tokens)."""
    total = len(ids) // 4
    return [
        (doc_id, start, min(width, total - start), crc32(ids[4 * start : 4 * (start + width)]), total)
        for start in range(0, total, width)
    ]


def _merger(first_id: int, last: bool, width: int, open_sequences: int) -> Callable[[tuple, pa.Table], pa.Table]:
    """Packs the leftovers of several tasks as one of them did."""

    def merge(key: tuple, left: pa.Table) -> pa.Table:
        space = OpenSequences(open_sequences, width, first_id | key[0].as_py() << 32)
        out = []
        left = left.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        for piece in zip(*(left.column(i).to_pylist() for i in range(5)), strict=True):
            out += space.place([piece], piece[2])
        return pa.Table.from_batches([_batch(out + space.finish(last))])

    return merge


def pack(docs: DataFrame, tokenizer_path: str, width: int = 4096, open_sequences: int = 64) -> DataFrame:
    """One row for each piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``."""

    def first(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all = _word_tokenizer(tokenizer_path).encode_all
        # High bits: round and task, so that ids are unique without counting across tasks.
        space = OpenSequences(open_sequences, width, TaskContext.get().partitionId() << 32)
        end = END_TOKEN.to_bytes(4, "little")
        for ids, bodies in slices(batches):
            out = []
            for doc_id, encoded in zip(ids, encode_all(bodies), strict=True):
                for piece in _pieces(doc_id, encoded + end, width):
                    out += space.place([piece], piece[2])
            yield _batch(out)
        yield _batch(space.finish(last=False))

    packed = stored(texts(docs).mapInArrow(first, PIECES), "packed_pieces")
    done = [packed.where("NOT open")]
    # Open sequences are few per task; each round leaves those of one task in MERGE_TASKS.
    left, round_number = packed.where("open").withColumn("task", F.expr("sequence_id >> 32")), 0
    while True:
        tasks = (left.agg(F.max("task")).first()[0] or 0) + 1
        round_number, merged_tasks = round_number + 1, -(-tasks // MERGE_TASKS)
        last = merged_tasks == 1

        merge = _merger(round_number << 56, last, width, open_sequences)
        left = left.withColumn("task", F.expr(f"task div {MERGE_TASKS}"))
        merged = stored(left.groupBy("task").applyInArrow(merge, PIECES), "merged_pieces")
        done.append(merged.where("NOT open"))
        if last:
            break
        left = merged.where("open").withColumn("task", F.expr("(sequence_id >> 32) & 16777215"))
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out.drop("open")

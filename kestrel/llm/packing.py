"""Documents as token ids, packed into training sequences of one length."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

ID_BYTES = 4
REMEMBERED_WORDS = 1_000_000  # at most some 250 MB

#: Where a tokenizer parts letters from punctuation anyway; "word" and "word." then share what is known of "word".
PUNCTUATION = re.compile(r"(?<=[A-Za-z])(?=[.,])")

PIECES = pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary(),
                    "doc_tokens": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64()})


class WordIds:
    """Token ids of texts, as little-endian unsigned 32-bit numbers.

    For tokenizers that join nothing across white space, nor letters with
    points or commas: each distinct piece is tokenized once and then looked up.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}

    def __call__(self, text: str) -> bytes:
        pieces = PUNCTUATION.sub(" ", text.replace("\n", " ")).split(" ")
        if new := list(set(pieces).difference(self.known)):
            if len(self.known) > REMEMBERED_WORDS:
                self.known, new = {}, list(set(pieces))
            found = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
            self.known.update(zip(new, (np.array(x.ids, "<u4").tobytes() for x in found)))
        return b"".join(map(self.known.__getitem__, pieces))


@lru_cache(1)
def word_ids(path: str) -> WordIds:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordIds(path)


class Packer:
    """Sum-of-squares packing of pieces into sequences of ``size`` tokens.

    ``levels[h]`` counts the open sequences that hold h tokens.  A piece goes
    where the sum of the squared counts grows least (Csirik et al., 2006),
    which keeps open sequences of many levels at hand, so later pieces find a
    full fit.  Once ``most_open`` sequences are open, a piece that fits none of
    them is cut to fill the fullest.
    """

    def __init__(self, size: int, most_open: int):
        self.size, self.most_open = size, most_open
        self.levels = np.zeros(size + 1, np.int64)
        self.open: dict[int, list[list[tuple]]] = {}
        self.n_open = 0

    def add(self, doc: int | None, start: int, ids: bytes, total: int) -> Iterator[list[tuple]]:
        """Place one piece of at most ``size`` tokens; returns the sequences this fills."""
        length = len(ids) // ID_BYTES
        level = self._best(length)
        if not level and length < self.size and self.n_open >= self.most_open:
            level = max(self.open)
            room = self.size - level
            if room < length:
                yield from self._put(level, (doc, start, ids[:room * ID_BYTES], total), room)
                yield from self.add(doc, start + room, ids[room * ID_BYTES:], total)
                return
        yield from self._put(level, (doc, start, ids, total), length)

    def _best(self, length: int) -> int:
        """The level to place a piece on; 0 opens a sequence."""
        before, after = self.levels[:self.size - length + 1], self.levels[length:]
        growth = 2 * (after - before) + 2
        growth[-1] -= 1  # a full sequence is no longer counted
        growth[0] = 2 * after[0] + 1 if length < self.size else 0
        growth[1:][before[1:] == 0] = np.iinfo(np.int64).max
        return len(growth) - 1 - int(growth[::-1].argmin())

    def _put(self, level: int, piece: tuple, length: int) -> Iterator[list[tuple]]:
        sequence: list[tuple] = []
        if level:
            sequence = self.open[level].pop()
            if not self.open[level]:
                del self.open[level]
            self.levels[level] -= 1
            self.n_open -= 1
        sequence.append(piece)
        if level + length == self.size:
            yield sequence
        else:
            self.open.setdefault(level + length, []).append(sequence)
            self.levels[level + length] += 1
            self.n_open += 1

    def rest(self) -> Iterator[list[tuple]]:
        """What the open sequences hold, cut into full sequences, then into ones whose lengths are powers of two."""
        pieces = [p for level in sorted(self.open, reverse=True) for s in self.open[level] for p in s]
        full, left = divmod(sum(len(p[2]) for p in pieces) // ID_BYTES, self.size)
        rooms = iter([self.size] * full + [1 << b for b in reversed(range(left.bit_length())) if left >> b & 1])
        sequence, room = [], 0
        for doc, start, ids, total in pieces:
            while ids:
                room = room or next(rooms)
                part, ids = ids[:room * ID_BYTES], ids[room * ID_BYTES:]
                sequence.append((doc, start, part, total))
                start += len(part) // ID_BYTES
                room -= len(part) // ID_BYTES
                if not room:
                    yield sequence
                    sequence = []


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 1, most_open: int = 1024) -> DataFrame:
    """Pack every document into sequences of ``size`` tokens; a row for each piece of a document.

    ids: the piece's token ids (little-endian unsigned 32-bit); start: its
    document's ids before it; doc_tokens: all ids of its document, ``end_id``
    at the end included; sequence_id, offset: where it lies.  Each task packs
    its own documents, so nothing is shuffled.  All sequences are full, but for
    at most a handful for each task, whose lengths are powers of two: no
    padding is needed.  A null or empty text is the ``end_id`` alone.

    tokenizer: path of a ``tokenizers`` file, the same on all executors, that
    drops white space and splits there and between letters and punctuation.
    """

    def packed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, packer, end = word_ids(tokenizer), Packer(size, most_open), np.array([end_id], "<u4").tobytes()
        sequence_ids = count(TaskContext.get().partitionId() << 33)

        def rows(sequences: Iterable[list[tuple]]) -> Iterator[tuple]:
            for sequence, sequence_id in zip(sequences, sequence_ids):
                offset = 0
                for doc, start, ids, total in sequence:
                    length = len(ids) // ID_BYTES
                    yield doc, start, length, ids, total, sequence_id, offset
                    offset += length

        def batch(found: list[tuple]) -> Iterator[pa.RecordBatch]:
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), PIECES)], schema=PIECES)

        for part in parts:
            found: list[tuple] = []
            for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                ids = ids_of(text or "") + end
                for at in range(0, len(ids), size * ID_BYTES):
                    found += rows(list(packer.add(doc, at // ID_BYTES, ids[at:at + size * ID_BYTES], len(ids) // ID_BYTES)))
            yield from batch(found)
        yield from batch(list(rows(list(packer.rest()))))

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(packed, from_arrow_schema(PIECES))

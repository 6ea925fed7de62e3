"""Removal of lines that repeat, exactly or nearly, across a corpus."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.llm.edit_links import edit_links, parities, rare_words, word_counts
from kestrel.llm.store import stored
from kestrel.llm.words import sequence_hashes, words_of
from kestrel.sources.intermediate import Intermediates

NEWLINE = ord("\n")

LINES = "doc_id long, line int, id long, size int, bits array<binary>, rare binary, codes binary"


def line_table(docs: DataFrame, min_words: int, similarity: float) -> DataFrame:
    """A row for each line of at least ``min_words`` words.

    line: index among the text's lines; id: hash of the normalised words in
    their order; size: number of words; bits, rare: what ``edit_links`` needs;
    codes: two bytes for each word.
    """
    counts = word_counts(docs)

    def lines(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            ids = part.column("doc_id").cast(pa.int64())
            for words in words_of(part.column("text")):
                breaks = np.flatnonzero(words.data == NEWLINE)
                # a word's line: line breaks before it, less those before its text
                line = np.searchsorted(breaks, words.start) - np.searchsorted(breaks, words.bounds)[words.text]
                first = np.flatnonzero(np.append(True, (np.diff(line) != 0) | (np.diff(words.text) != 0)))[:len(line)]
                if not len(first):
                    continue
                size = np.diff(np.append(first, len(line)))
                ends = 2 * np.cumsum(size, dtype=np.int64)
                codes = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(size), [
                    None, pa.py_buffer(np.append(0, ends)), pa.py_buffer((words.hashes >> np.uint64(48)).astype(np.uint16))])
                yield pa.RecordBatch.from_arrays([
                    ids.take(pa.array(words.first + words.text[first])), pa.array(line[first].astype(np.int32)),
                    pa.array(sequence_hashes(words.hashes, first).view(np.int64)), pa.array(size.astype(np.int32)),
                    parities(words.hashes, first, similarity), rare_words(words.hashes, first, counts, similarity).cast(pa.binary()), codes.cast(pa.binary()),
                ], ["doc_id", "line", "id", "size", "bits", "rare", "codes"]).filter(pa.array(size >= min_words))

    return docs.select("doc_id", "text").mapInArrow(lines, LINES)


def edit_distance(a: Sequence[int], b: Sequence[int]) -> int:
    """Levenshtein distance, a column of the table at a time in the bits of one number (Myers, 1999)."""
    if not len(a):
        return len(b)
    places: dict[int, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    every, top = (1 << len(a)) - 1, 1 << len(a) - 1
    up, down, distance = every, 0, len(a)
    for c in b:
        equal = places.get(c, 0)
        keeps = equal | down
        across = (((equal & up) + up) ^ up) | equal
        rises, falls = down | every & ~(across | up), up & across
        distance += bool(rises & top) - bool(falls & top)
        rises = rises << 1 | 1
        up, down = (falls << 1 | ~(keeps | rises)) & every, rises & keeps & every
    return distance


def edit_distances(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """``edit_distance`` of each two sequences of 1 to 64 numbers at the same place of two lists, all at once."""
    sizes = [np.array([len(x) for x in side]) for side in (a, b)]
    left, right = np.full((len(a), 64), -1), np.full((len(b), 64), -2)
    for table, side, size in zip((left, right), (a, b), sizes):
        table[np.arange(64) < size[:, None]] = np.concatenate(side)
    one = np.uint64(1)
    top, distance = one << (sizes[0] - 1).astype(np.uint64), sizes[0].copy()
    up, down = np.full(len(a), ~np.uint64(0)), np.zeros(len(a), np.uint64)
    for j in range(sizes[1].max()):
        equal = np.packbits(left == right[:, j, None], axis=1, bitorder="little").view(np.uint64).ravel()
        keeps = equal | down
        across = (((equal & up) + up) ^ up) | equal
        rises, falls = down | ~(across | up), up & across
        distance += (j < sizes[1]) * (((rises & top) != 0).astype(int) - ((falls & top) != 0))
        rises = rises << one | one
        up, down = falls << one | ~(keeps | rises), rises & keeps
    return distance


def close_lines(similarity: float):
    """Whether lines' word codes have at least this edit similarity: 1 - distance / longer length."""

    def close(a: list[bytes], b: list[bytes]) -> np.ndarray:
        a, b = ([np.frombuffer(x, np.uint16) for x in side] for side in (a, b))
        longer = np.array([max(len(x), len(y)) for x, y in zip(a, b)])
        distance, short = np.empty(len(a), np.int64), np.flatnonzero(longer <= 64)
        if len(short) < 16:  # too few to gain
            short = short[:0]
        else:
            distance[short] = edit_distances([a[i] for i in short], [b[i] for i in short])
        for i in np.setdiff1d(np.arange(len(a)), short):
            distance[i] = edit_distance(a[i].tolist(), b[i].tolist())
        return distance <= (1 - similarity) * longer + 1e-9

    return close


def repeated_lines(docs: DataFrame, min_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Rows (doc_id, lines): the lines of each document that repeat an earlier one.

    Two lines link if the edit similarity of their normalised words, numbers
    included, is at least ``similarity``.  Of all lines that links
    connect, the first one by doc_id and line stays.
    """
    tables = Intermediates(docs.sparkSession, "lines")
    every = tables.store(line_table(docs, min_words, similarity).where("doc_id is not null"))
    distinct = stored(every.groupBy("id").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n")), "distinct-lines")
    links = edit_links(every, distinct.select("id", "first.*"), similarity, close_lines(similarity))
    groups = distinct.join(connected_components(links), "id", "left").where("n > 1 or component is not null").withColumn("group", F.coalesce("component", "id"))
    repeats = groups.join(groups.groupBy("group").agg(F.min("first").alias("kept")), "group").select("id", "kept")
    gone = stored(every.select("doc_id", "line", "id").join(repeats, "id").where(
        F.struct("doc_id", "line") != F.col("kept")).groupBy("doc_id").agg(F.collect_set("line").alias("lines")), "repeated-lines")
    tables.remove()
    return gone


def dedup_lines(docs: DataFrame, min_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` without the lines that repeat an earlier line of the corpus, and with lines_removed (long).

    See ``repeated_lines``.  Lines of fewer than ``min_words`` words stay: that
    two texts share them says little.  A text that loses no line is unchanged,
    null included; one that loses all lines is empty.  Rows that share a doc_id
    count as one document; rows without doc_id are left as they are.  A column
    named lines_removed is replaced; all others are kept.
    """

    @F.pandas_udf("string")
    def without(text: pd.Series, lines: pd.Series) -> pd.Series:
        def rest(t: str | None, gone: np.ndarray | None) -> str | None:
            if t is None or gone is None:
                return t
            gone = set(gone.tolist())
            return "\n".join(x for i, x in enumerate(t.split("\n")) if i not in gone)

        return pd.Series([rest(t, gone) for t, gone in zip(text, lines)], dtype=object)

    gone = repeated_lines(docs, min_words, similarity).select(F.col("doc_id").alias("_id"), F.col("lines").alias("_lines"))
    lines = gone["_lines"]
    columns = [c for c in docs.columns if c.lower() != "lines_removed"]
    return docs.join(gone, docs["doc_id"] == gone["_id"], "left").select(
        *[without(docs["text"], lines).alias("text") if c == "text" else docs[f"`{c}`"] for c in columns],
        F.when(lines.isNull(), 0).otherwise(F.size(lines)).cast("long").alias("lines_removed"))

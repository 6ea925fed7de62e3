"""Links between word sequences of a given edit similarity, without comparing all pairs.

If two sequences differ by few edits, most of their words are the same.  So,
with the words of each sequence sorted in one order, rare ones first, both have
a word in common among the first few (one more than edits are allowed).  Each
sequence goes into a bucket for each of these words, and only sequences of one
bucket are compared.  The order affects the speed alone: no link is lost.

The buckets hold a few bytes for each sequence, its parities, which tell nearly
all dissimilar pairs apart.  They go through the shuffle packed, many in a row.
The words themselves are needed only once: for the sequences that parities
connect, directly or through others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.llm.store import TURNS, stored
from kestrel.llm.words import mixed, rank_in_group, words_of

#: Rows of a bucket that are compared in one task; larger buckets are split into parts, and each two parts meet.
BUCKET_ROWS = 2_048

#: Most bits of parities for a sequence; they tell sequences of up to 10,000 words apart.
PARITY_BITS = 8_192

COUNT_BITS = 18

#: Places in buckets that one task searches, about; so many pairs are compared at once; bytes of parities packed at once.
TASK_PLACES = 400_000
PAIRS_AT_ONCE = 1 << 17
PACKED_BYTES = 1 << 25

#: Tells for each two sequences at the same place of two lists whether they are similar.
Similar = Callable[[list[bytes], list[bytes]], np.ndarray]


def word_counts(docs: DataFrame) -> np.ndarray:
    """How often words occur in the texts, by the leading bits of their hashes."""

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, np.int64)
        for part in parts:
            for words in words_of(part.column("text")):
                counts += np.bincount((words.hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(counts))
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(counts[found])], ["word", "n"])

    found = docs.select("text").mapInArrow(count, "word int, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    counts[found["word"].to_numpy(np.int64)] = found["n"]
    return np.minimum(counts, 2**32 - 1).astype(np.uint32)


def allowed_edits(size: np.ndarray, similarity: float) -> np.ndarray:
    return np.floor((1 - similarity) * size + 1e-9).astype(np.int64)


def rare_words(hashes: np.ndarray, starts: np.ndarray, counts: np.ndarray, similarity: float) -> pa.LargeBinaryArray:
    """For each sequence, as many of its rarest words as it needs, four bytes each.

    The second occurrence of a word in a sequence counts as a word of its own, and so on.
    """
    if len(starts) > 1 << 20:
        middle = len(starts) // 2
        cut = starts[middle]
        return pa.concat_arrays([rare_words(hashes[:cut], starts[:middle], counts, similarity), rare_words(hashes[cut:], starts[middle:] - cut, counts, similarity)])
    size = np.diff(np.append(starts, len(hashes)))
    # one number to sort by: 20 bits for the sequence, 8 for how common the word is, 36 for the word
    common = (8 * np.log2(np.maximum(counts, 1))).astype(np.uint64) << np.uint64(36)
    order = common[hashes >> np.uint64(64 - COUNT_BITS)] | hashes & np.uint64(2**36 - 1)
    order = np.sort(order | np.repeat(np.arange(len(size), dtype=np.uint64) << np.uint64(44), size))
    new = np.flatnonzero(np.append(True, order[1:] != order[:-1]))
    words = mixed((order & np.uint64(2**44 - 1)) + mixed(rank_in_group(new, len(order)).astype(np.uint64)))
    needed = allowed_edits(size, similarity) + 1
    rare = (words[rank_in_group(starts, len(order)) < np.repeat(needed, size)] >> np.uint64(32)).astype(np.uint32)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(4 * np.append(0, np.cumsum(needed))), pa.py_buffer(rare)])


def _parity_bits(size: np.ndarray) -> np.ndarray:
    """At least two bits for each word, as a power of two from 64 to ``PARITY_BITS``."""
    return np.exp2(np.ceil(np.log2(np.clip(2 * size, 64, PARITY_BITS)))).astype(np.int64)


def parities(hashes: np.ndarray, starts: np.ndarray, similarity: float) -> pa.ListArray:
    """For each sequence, bits that tell which hashes occur an odd number of times; an edit changes two at most.

    Sequences are compared at the width that suits the longer one, so each has
    its bits at all widths that a similar sequence may have.
    """
    size = np.diff(np.append(starts, len(hashes)))
    least, most = _parity_bits(size), _parity_bits(size / max(similarity, 1e-9) + 1e-6)
    widths = np.log2(most // least).astype(np.int64) + 1
    lists = np.append(0, np.cumsum(widths))
    row = np.repeat(np.arange(len(size)), widths)
    width = least[row] << rank_in_group(lists[:-1], len(row))
    ends, words = np.append(0, np.cumsum(width)), np.append(0, np.cumsum(size[row]))
    own = hashes[np.repeat(starts[row], size[row]) + rank_in_group(words[:-1], words[-1])].astype(np.int64)
    odd = np.bincount(np.repeat(ends[:-1], size[row]) + (own & np.repeat(width - 1, size[row])), minlength=ends[-1]) & 1
    bits = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(row), [
        None, pa.py_buffer(ends // 8), pa.py_buffer(np.packbits(odd.astype(np.uint8), bitorder="little"))])
    return pa.ListArray.from_arrays(pa.array(lists.astype(np.int32)), bits.cast(pa.binary()))


def _near(bucket: np.ndarray, size: np.ndarray, node: np.ndarray, bits: np.ndarray, similarity: float, root: np.ndarray,
          at_once: int = PAIRS_AT_ONCE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (i, j) of rows of one bucket that size and parities allow to be similar, while their roots differ.

    Rows are sorted by bucket and size, so that those a row may be similar to follow it in one run.
    """
    edits = allowed_edits(size, similarity)
    first = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))[:len(bucket)]
    group = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(bucket)))) << 32
    longest = np.minimum(np.floor(size / max(similarity, 1e-9) + 1e-6), 2**32 - 1).astype(np.int64)
    others = np.searchsorted(group + size, group + longest, "right") - np.arange(len(bucket)) - 1
    # neighbours first, then ever wider: rows that are connected by then need no comparison
    skip = 0
    while (rows := np.flatnonzero(others > skip)).size:
        counts = np.minimum(others[rows] - skip, max(skip, 1))
        ends = np.cumsum(counts)
        start = 0
        while start < len(rows):
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] - counts[start] + at_once, "right")))
            count = counts[start:stop]
            i = np.repeat(rows[start:stop], count)
            j = i + 1 + skip + rank_in_group(np.cumsum(count) - count, len(i))
            apart = root[node[i]] != root[node[j]]
            i, j = i[apart], j[apart]
            # a word that is added or left out changes one bit, a changed word two
            changed = np.bitwise_count(bits[i] ^ bits[j]).sum(axis=1, dtype=np.int64) if bits.shape[1] > 1 else np.bitwise_count(bits[i, 0] ^ bits[j, 0])
            longer = size[j] - size[i]
            near = (longer <= edits[j]) & (changed + longer <= 2 * edits[j])
            if near.any():
                yield i[near], j[near]
            start = stop
        skip += max(skip, 1)


def _pairs(rows: pd.DataFrame, similarity: float, root: np.ndarray) -> Iterator[np.ndarray]:
    """Nodes and places (a, b, i, j) of the rows that ``_near`` finds, at each width of parities."""
    width = rows["bits"].str.len().to_numpy()
    for w in np.unique(width):
        place = np.flatnonzero(width == w)
        place = place[np.lexsort((rows["size"].to_numpy()[place], rows["bucket"].to_numpy()[place]))]
        bucket, size, node = (rows[c].to_numpy()[place].astype(np.int64) for c in ("bucket", "size", "node"))
        bits = np.frombuffer(b"".join(rows["bits"].to_numpy()[place]), np.uint64).reshape(len(place), -1)
        for i, j in _near(bucket, size, node, bits, similarity, root, PAIRS_AT_ONCE // 32):
            yield np.column_stack([node[i], node[j], place[i], place[j]])


def _join(root: np.ndarray, pairs: np.ndarray) -> None:
    """Give the nodes of each pair the same root, the smallest."""
    for a, b in pairs.tolist():
        while root[a] != a:
            a = root[a]
        while root[b] != b:
            b = root[b]
        root[max(a, b)] = min(a, b)
    while (root != (up := root[root])).any():
        root[:] = up


def _whole_buckets(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by bucket, in pieces that end where a bucket ends."""
    held = []
    for part in parts:
        if not len(part):
            continue
        bucket = part["bucket"].to_numpy()
        cut = int(np.searchsorted(bucket, bucket[-1]))
        if cut or held and held[-1]["bucket"].iloc[-1] != bucket[0]:
            yield pd.concat([*held, part.iloc[:cut]], ignore_index=True)
            held = []
        held.append(part.iloc[cut:])
    if held:
        yield pd.concat(held, ignore_index=True)


def _connected(rows: DataFrame, similarity: float, bucket_rows: int, similar: Similar | None = None) -> DataFrame:
    """Links (id, other) that connect all rows of one key that parities, and ``similar`` if given, find similar.

    rows: key long, id long, size int, bits binary, and codes binary for ``similar``.
    """

    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _whole_buckets(parts):
            ids, part["node"] = np.unique(part["id"].to_numpy(), return_inverse=True)
            root, words = np.arange(len(ids)), part["codes"].tolist() if similar else None
            for pairs in _pairs(part, similarity, root):
                if similar:
                    pairs = pairs[similar([words[i] for i in pairs[:, 2]], [words[j] for j in pairs[:, 3]])]
                _join(root, pairs[:, :2])
            linked = root != np.arange(len(root))
            yield pd.DataFrame({"id": ids[linked], "other": ids[root[linked]]})

    parts = rows.groupBy("key").count().where(F.col("count") > bucket_rows).select("key", F.ceil(F.col("count") / bucket_rows).cast("int").alias("parts"))
    dealt = rows.join(F.broadcast(parts), "key", "left").withColumn("part", F.expr("pmod(xxhash64(id), coalesce(parts, 1))")).withColumn(
        "with", F.explode(F.expr("sequence(0, coalesce(parts, 1) - 1)"))).withColumn(
        "bucket", F.xxhash64("key", F.least("part", "with"), F.greatest("part", "with"))).drop("key", "parts", "part", "with")
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # few bytes can take long, so tasks are not merged by size
    return dealt.repartition(tasks, "bucket").sortWithinPartitions("bucket").mapInPandas(search, "id long, other long").distinct()


def _packed(rows: DataFrame, parts: int, turn: int) -> DataFrame:
    """The places of a turn's buckets: a row for each part of the buckets, width of parities and piece of the input.

    Each column but part and width holds the numbers of many places, end to end.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, once = np.unique(batch.column("id").to_numpy(), return_index=True)
            batch = batch.take(pa.array(once))
            size, words, bits = batch.column("size").to_numpy(), batch.column("rare"), batch.column("bits")
            ends = np.append(0, np.cumsum(pc.binary_length(words).to_numpy() // 4))
            words = np.frombuffer(b"".join(words.to_pylist()), np.uint32)
            mine = words % TURNS == turn
            count = np.diff(np.append(0, np.cumsum(mine))[ends])
            first, words = np.cumsum(count) - count, words[mine]
            row, bits = np.repeat(np.arange(len(ids)), pc.list_value_length(bits).to_numpy()), bits.flatten()
            width = pc.binary_length(bits).to_numpy()
            for w in np.unique(width):
                at = np.flatnonzero(width == w)
                table, own = np.frombuffer(b"".join(bits.take(pa.array(at)).to_pylist()), np.uint8).reshape(len(at), w), row[at]
                piece = np.cumsum(count[own] * int(w)) // PACKED_BYTES
                for some in np.split(np.arange(len(at)), np.flatnonzero(np.diff(piece)) + 1):
                    n = count[own[some]]
                    place = np.repeat(some, n)
                    bucket = mixed(words[np.repeat(first[own[some]], n) + rank_in_group(np.cumsum(n) - n, len(place))] + (np.uint64(w) << np.uint64(32)))
                    if not len(place):
                        continue
                    part = ((bucket & np.uint64(2**32 - 1)) % np.uint64(parts)).astype(np.int32)
                    order = np.argsort(part)
                    part, place, bucket = part[order], place[order], (bucket[order] >> np.uint64(32)).astype(np.uint32)
                    starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
                    ends = np.append(starts, len(part))
                    columns = [pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer((ends * each).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(x))])
                               for x, each in ((bucket, 4), (ids[own[place]], 8), (size[own[place]].astype(np.int32), 4), (table[place], int(w)))]
                    yield pa.RecordBatch.from_arrays([pa.array(part[starts]), pa.array(np.full(len(starts), w, np.int32)), *columns],
                                                     ["part", "width", "bucket", "id", "size", "bits"])

    return rows.select("id", "size", "rare", "bits").mapInArrow(pack, "part int, width int, bucket binary, id binary, size binary, bits binary")


def _candidates(rows: DataFrame, similarity: float, bucket_rows: int) -> DataFrame:
    """Links (id, other) that connect all ids that share a rare word and that parities find similar."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        for w in np.unique(table.column("width").to_numpy()) if table else ():
            some = table.filter(pc.equal(table.column("width"), int(w)))
            bucket, ids, size, bits = (np.frombuffer(b"".join(some.column(c).to_pylist()), kind) for c, kind in (
                ("bucket", np.uint32), ("id", np.int64), ("size", np.int32), ("bits", np.uint64)))
            if size.max() < 1 << 12:
                order = np.argsort(bucket.astype(np.uint64) << np.uint64(32) | size.astype(np.uint64) << np.uint64(20) | ids.view(np.uint64) & np.uint64(2**20 - 1))
            else:
                order = np.lexsort((ids, size, bucket))
            bucket, ids, size = bucket[order], ids[order], size[order].astype(np.int64)
            new = np.append(True, (bucket[1:] != bucket[:-1]) | (ids[1:] != ids[:-1]))  # copies come from several pieces
            bucket, ids, size, bits = bucket[new], ids[new], size[new], bits.reshape(len(order), -1)[order[new]]
            first = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
            many = np.diff(np.append(first, len(bucket)))
            many = np.repeat(many, many)
            large = np.flatnonzero(many > bucket_rows)
            for k in range(0, len(large), 10_000):
                at = large[k:k + 10_000]
                yield pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.nulls(len(at), pa.int64()), pa.array(bucket[at].astype(np.int64)), pa.array(size[at].astype(np.int32)), pa.array(
                    [x.tobytes() for x in bits[at]], pa.binary())], ["id", "other", "key", "size", "bits"])
            at = np.flatnonzero((many > 1) & (many <= bucket_rows))
            bucket, ids, size, bits = bucket[at], ids[at], size[at], bits[at]
            ids, node = np.unique(ids, return_inverse=True)
            root = np.arange(len(ids))
            for i, j in _near(bucket, size, node, bits, similarity, root):
                _join(root, np.column_stack([node[i], node[j]]))
            linked = np.flatnonzero(root != np.arange(len(root)))
            none = [pa.nulls(len(linked), kind) for kind in (pa.int64(), pa.int32(), pa.binary())]
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]]), *none], ["id", "other", "key", "size", "bits"])

    places = rows.agg(F.sum(F.octet_length("rare") / 4)).first()[0] or 0
    tasks = 1 + int(places / TURNS / TASK_PLACES)
    found = reduce(DataFrame.unionByName, [stored(_packed(rows, 8 * tasks, turn).repartition(tasks, "part").mapInArrow(
        search, "id long, other long, key long, size int, bits binary"), "line-candidates") for turn in range(TURNS)])
    links, large = found.where("key is null").select("id", "other"), found.where("key is not null").select("key", "id", "size", "bits")
    return links if large.isEmpty() else links.unionByName(stored(_connected(large, similarity, bucket_rows), "line-candidates"))


def edit_links(rows: DataFrame, firsts: DataFrame, similarity: float, similar: Similar, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Pairs (id, other) that connect all ids whose sequences are similar.

    rows: id long, size int, bits array of binary (``parities``), rare binary
    (``rare_words``), codes binary, for ``similar``.  Rows of one id are copies;
    firsts: id and the other columns of ``rows`` that tell one copy of each id.
    """
    groups = connected_components(_candidates(rows, similarity, bucket_rows))
    groups = groups.join(groups.groupBy("component").agg(F.count("*").alias("members")), "component").join(firsts, "id")
    close = stored(rows.join(groups, firsts.columns).select("id", "component", "members", "size", "bits", "rare", "codes"), "close-lines")
    # a group too large for one task is searched by its rare words
    words = F.expr("transform(sequence(1, octet_length(rare), 4), at -> substring(rare, at, 4))")
    close = close.withColumn("word", F.explode(F.when(F.col("members") > bucket_rows, words).otherwise(F.array(F.lit(b"")))))
    close = close.select("component", "word", "id", "size", "codes", F.explode("bits").alias("bits"))
    close = close.select(F.xxhash64("component", "word", F.length("bits")).alias("key"), "id", "size", "bits", "codes")
    return stored(_connected(close, similarity, bucket_rows, similar), "line-links")

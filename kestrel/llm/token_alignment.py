"""Which tokens of two tokenizers stand for the same text, over a whole corpus."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from kestrel.llm.store import stored

#: How the byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts are aligned in blocks of about this many bytes, and link counts are looked up once for each block.
BLOCK_BYTES = 2 << 20

#: Texts with more copies than this share of all documents are joined by broadcast; there are at most 1,000 of them.
FREQUENT = 0.001

MEASURES = ["n_a", "n_b", "n_groups", "n_links"]

TEXT = T.StructType([T.StructField("digest", T.BinaryType())] + [T.StructField(n, T.LongType()) for n in MEASURES]
                    + [T.StructField("groups_sha256", T.StringType()), T.StructField("links", T.ArrayType(T.IntegerType()))])

BLOCK = T.StructType([T.StructField("block", T.LongType()), T.StructField("pairs", T.ArrayType(T.LongType())),
                      T.StructField("counts", T.ArrayType(T.LongType())), T.StructField("texts", T.ArrayType(TEXT))])


def byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: visible ones for themselves, the rest for letters from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Tokens:
    """Encodes texts, each with a space before it, and knows the bytes of each id."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], size: int, bytes_of: dict[int, bytes]):
        self.encode = encode
        self.bytes = [bytes_of.get(i, b"") for i in range(size)]
        self.lengths = np.array(list(map(len, self.bytes)))

    def text(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.bytes.__getitem__, ids))


def byte_level(path: str) -> Tokens:
    """A byte-level tokenizer file whose ids rise in the order of its merges; its special tokens are ordinary text."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    special, letters = {t["content"] for t in model["added_tokens"]}, byte_of_letter()
    ranks = {bytes(map(letters.__getitem__, token)): i for token, i in model["model"]["vocab"].items() if token not in special}
    tokenizer = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return Tokens(lambda texts: [tokenizer.encode_ordinary(" " + t) for t in texts], max(ranks.values()) + 1, {i: b for b, i in ranks.items()})


def pieces(path: str) -> Tokens:
    """A sentencepiece model that puts a space before each text."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    names = model.id_to_piece(list(range(size)))
    found = {i: bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)}
    return Tokens(lambda texts: model.encode(texts, num_threads=1), size, found)


class Aligner:
    """Aligns the tokens of two tokenizers, many texts at a time."""

    def __init__(self, first: Tokens, second: Tokens):
        self.first, self.second = first, second
        #: Each id as text, followed by a comma or by what ends its side of a group.
        self.names = [f"{i}{mark}" for side, end in ((first, "|"), (second, ";")) for mark in (",", end) for i in range(len(side.bytes))]

    def kept(self, texts: list[str], a: list[list[int]], b: list[list[int]]) -> list[bool]:
        """Which texts have tokens whose bytes are those of the text."""
        whole = [f" {t}".encode() if t else b"" for t in texts]
        return [bool(w) and self.first.text(x) == w == self.second.text(y) for w, x, y in zip(whole, a, b)]

    def __call__(self, texts: list[str]) -> tuple[list[tuple], np.ndarray]:
        """Numbers of tokens of both sides, of groups and links, and the groups' digest, for each text; then all links.

        Two tokens link if their byte ranges overlap; each stretch between two
        ends of either side is one such overlap.
        """
        a, b = self.first.encode(texts), self.second.encode(texts)
        good = self.kept(texts, a, b)
        a, b = ([x if ok else [] for x, ok in zip(side, good)] for side in (a, b))
        a_ids, b_ids = (np.fromiter(chain.from_iterable(side), np.int64) for side in (a, b))
        a_ends, b_ends = np.cumsum(self.first.lengths[a_ids]), np.cumsum(self.second.lengths[b_ids])
        a_cut, b_cut = (np.cumsum([0, *map(len, side)]) for side in (a, b))
        text_ends = np.append(0, a_ends)[a_cut]
        total = int(text_ends[-1])
        marks = np.zeros(total + 1, np.uint8)
        marks[a_ends] = 1
        marks[b_ends] |= 2
        marks[0] = 0
        overlaps, groups = np.flatnonzero(marks), np.cumsum(marks == 3)
        a_group, b_group = groups[a_ends - 1], groups[b_ends - 1]
        # each group's tokens of the first side stand before those of the second
        a_last, b_last = marks[a_ends] == 3, marks[b_ends] == 3
        order = np.empty(len(a_ids) + len(b_ids), np.int64)
        order[np.arange(len(a_ids)) + np.searchsorted(b_group, a_group)] = a_ids + a_last * len(self.first.bytes)
        order[np.arange(len(b_ids)) + np.searchsorted(a_group, b_group, "right")] = b_ids + b_last * len(self.second.bytes) + 2 * len(self.first.bytes)
        names = list(map(self.names.__getitem__, order.tolist()))
        cuts = (a_cut + b_cut).tolist()
        digests = [sha256("".join(names[i:j])[:-1].encode()).hexdigest() if i < j else "" for i, j in zip(cuts, cuts[1:])]
        link_cut = np.searchsorted(overlaps, text_ends, "right")
        links = a_ids[np.searchsorted(a_ends, overlaps)] * len(self.second.bytes) + b_ids[np.searchsorted(b_ends, overlaps)]
        measures = zip(np.diff(a_cut).tolist(), np.diff(b_cut).tolist(), np.diff(groups[text_ends]).tolist(), np.diff(link_cut).tolist(), digests)
        return list(measures), links


@lru_cache(1)
def aligner(first_path: str, second_path: str) -> Aligner:
    return Aligner(byte_level(first_path), pieces(second_path))


def token_links(docs: DataFrame, first_path: str, second_path: str) -> DataFrame:
    """How the tokens of each document link between two tokenizers.

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links, n_best, count_sum
    and groups_sha256.  A link joins two tokens whose bytes overlap; its count
    is how often the corpus links the same two ids, copies of texts included.
    n_best counts the links whose count is the highest of their second id, and
    count_sum adds the counts of all links.  Null and empty texts, and those
    that a tokenizer changes, have no tokens: zeros and an empty digest.
    Further columns are left out; repeated doc_ids keep one row each.

    first_path: a byte-level ``tokenizers`` file; second_path: a
    sentencepiece model; both the same on all executors.

    Each distinct text is aligned once.
    """
    docs = docs.select(docs["doc_id"].cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    distinct = docs.groupBy("text").agg(F.count("*").alias("copies"))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(first_path, second_path)

        def block(rows: list[tuple[str, int, bytes]]) -> pa.RecordBatch:
            texts, copies, digests = zip(*rows)
            measures, links = align(list(texts))
            pairs, places = np.unique(links, return_inverse=True)
            sizes = [m[3] for m in measures]
            counts = np.bincount(places, np.repeat(copies, sizes), len(pairs)).astype(np.int64)
            cuts = np.cumsum([0, *sizes])
            found = [dict(zip(TEXT.names, (d, *m, places[i:j].astype(np.int32)))) for d, m, i, j in zip(digests, measures, cuts, cuts[1:])]
            name = int.from_bytes(sha256(b"".join(digests)).digest()[:8], "little", signed=True)
            return pa.RecordBatch.from_pylist([dict(zip(BLOCK.names, (name, pairs, counts, found)))], schema=arrow_block)

        rows, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(k).to_pylist() for k in range(3))):
                rows.append(row)
                size += len(row[0])
                if size >= BLOCK_BYTES:
                    yield block(rows)
                    rows, size = [], 0
        if rows:
            yield block(rows)

    arrow_block = to_arrow_schema(BLOCK)
    width = len(pieces(second_path).bytes)
    digest = F.unhex(F.sha2("text", 256))
    blocks = stored(distinct.select("text", "copies", digest.alias("digest")).mapInArrow(aligned, BLOCK), "aligned-texts")

    found = blocks.select("block", F.posexplode("pairs").alias("place", "pair"), "counts")
    counts = (found.select("pair", F.get("counts", F.col("place")).alias("count")).groupBy("pair").agg(F.sum("count").alias("count"))
              .withColumn("second", F.pmod("pair", F.lit(width))))
    best = counts.groupBy("second").agg(F.max("count").alias("most"))
    counts = stored(counts.join(best, "second").select("pair", "count", (F.col("count") == F.col("most")).alias("best")), "link-counts")
    # the counts of a block's pairs, in the order of the pairs
    known = found.select("block", "place", "pair").join(counts, "pair").groupBy("block").agg(
        F.array_sort(F.collect_list(F.struct("place", "count", "best"))).alias("known"))

    measured = T.StructType(TEXT.fields[:-1] + [T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])
    arrow_measured = to_arrow_schema(measured)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, counts, best in zip(batch.column(0), batch.column(1), batch.column(2)):
                fields = texts.values.flatten()
                links = fields[-1]
                places, cuts = links.flatten().to_numpy(), np.append(0, np.cumsum(links.value_lengths().to_numpy()))
                sums = [np.append(0, np.cumsum(known.values.to_numpy(zero_copy_only=False).astype(np.int64)[places])) if len(places) else np.zeros(1, np.int64)
                        for known in (best, counts)]
                yield pa.RecordBatch.from_arrays([*fields[:-1], *(pa.array(s[cuts[1:]] - s[cuts[:-1]]) for s in sums)], schema=arrow_measured)

    texts = blocks.select("block", "texts").join(known, "block", "left").select(
        "texts", F.coalesce("known.count", F.array().cast("array<bigint>")).alias("counts"),
        F.coalesce("known.best", F.array().cast("array<boolean>")).alias("best"))
    texts = stored(texts.mapInArrow(summed, measured), "aligned-measures")

    named = stored(docs.select("doc_id", digest.alias("digest")), "text-digests")
    copies = named.groupBy("digest").agg(F.count("*").alias("copies"))
    frequent = stored(copies.where(F.col("copies") > FREQUENT * named.count()).select("digest"), "frequent-texts")
    few = texts.join(F.broadcast(frequent), "digest", "left_semi")
    many = texts.join(F.broadcast(frequent), "digest", "left_anti")
    rows = named.join(F.broadcast(few), "digest").unionByName(named.join(F.broadcast(frequent), "digest", "left_anti").join(many, "digest"))
    return rows.select("doc_id", *MEASURES, "n_best", "count_sum", "groups_sha256")

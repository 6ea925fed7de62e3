"""Similar lines against brute force; all texts are made up for the tests."""

import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from kestrel.llm import edit_links
from kestrel.llm.line_dedup import dedup_lines, edit_distance, line_table
from kestrel.llm.words import words_of


@pytest.mark.parametrize("bucket_rows", [2048, 5])
def test_all_similar_lines_go(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(edit_links.edit_links, "__defaults__", (bucket_rows,))
    rng = random.Random(4)
    lines = []
    for size in [5, 6, 9, 10, 20, 33, 50, 80] * 6:
        line = [rng.randrange(3000) for _ in range(size)]
        lines.append(line)
        for share in (0.05, 0.1, 0.2, 0.2, 0.25):
            near = list(line)
            for _ in range(max(1, int(share * size))):
                at = rng.randrange(len(near))
                near[at:at + rng.randint(0, 1)] = [rng.randrange(3000)] * rng.randint(0, 1)
            lines.append(near)
    lines += [[rng.randrange(4) for _ in range(rng.randint(5, 9))] for _ in range(60)]
    lines = [line for line in lines if len(line) >= 5]
    rng.shuffle(lines)
    group = list(range(len(lines)))
    for i, a in enumerate(lines):
        for j, b in enumerate(lines[:i]):
            if group[i] != group[j] and edit_distance(a, b) <= 0.2 * max(len(a), len(b)) + 1e-9:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(i, " ".join(f"w{w}" for w in line)) for i, line in enumerate(lines)], "doc_id long, text string")
    gone = {r.doc_id for r in dedup_lines(docs).where("lines_removed > 0").collect()}
    assert gone == {i for i, g in enumerate(group) if g != i}


def test_rows_of_numbers_stay(spark):
    rows = [f"2024-01-{d:02} {d * 7 % 90 + 10}.{d % 10} {d * 13 % 90 + 10}.{d * 3 % 10}" for d in range(10, 30)]
    got = dedup_lines(spark.createDataFrame([(1, "\n".join(rows)), (2, rows[3])], "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.lines_removed for r in got] == [0, 1]


def test_words_of_all_texts_count(spark):
    counts = edit_links.word_counts(spark.createDataFrame([(f"word{i} " * 2_000,) for i in range(2_100)] + [(None,)], "text string"))
    assert counts.sum() == 2_000 * 2_100


def test_long_lines_take_few_bytes_in_buckets():
    """Lines of 300 words that differ in most of them are told apart without their words."""
    rng = np.random.default_rng(2)
    hashes = rng.integers(0, 2**63, 600 * 300).astype(np.uint64)
    bits = edit_links.parities(hashes, np.arange(600) * 300, 0.8).to_pylist()
    assert {len(b) for row in bits for b in row} == {128}
    rows = pd.DataFrame({"bucket": 1, "size": 300, "node": range(600), "bits": [row[0] for row in bits]})
    assert not list(edit_links._pairs(rows, 0.8, np.arange(600)))


def test_buckets_go_through_the_shuffle_packed(spark):
    """Every rare word of every line reaches a bucket, in a few rows."""
    lines = [" ".join(f"w{(i * 37 + k * k) % 5000}" for k in range(20)) for i in range(400)]
    table = line_table(spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string"), 5, 0.8)
    packed = [row for turn in range(edit_links.TURNS) for row in edit_links._packed(table, 3, turn).collect()]
    assert len(packed) <= 3 * edit_links.TURNS
    assert sum(len(row.id) // 8 for row in packed) == sum(len(row.bucket) // 4 for row in packed) == 400 * 5


def test_words_are_told_apart_to_their_end():
    long = "internationalisation"
    hashes = np.concatenate([w.hashes for w in words_of(pa.array([f"{long} {long[:-1]} {long[:16]}", f"{long[:8]} {long.upper()}", None, long[:16]]))])
    assert len(set(hashes.tolist())) == 4 and hashes[0] == hashes[4] and hashes[2] == hashes[5]

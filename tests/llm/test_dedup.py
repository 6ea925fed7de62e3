"""Near-duplicate documents and lines against brute force; all texts are made up for the tests."""

import random

import numpy as np
import pandas as pd
import pytest
import xxhash

from kestrel.llm.components import connected_components
from kestrel.llm.hamming import deletion_variants, equal_blocks, hamming_links
from kestrel.llm.line_dedup import dedup_lines, edit_distance, edit_distances
from kestrel.llm.simhash_dedup import fingerprint, near_duplicates

DOCS = "doc_id long, text string, lang string, source string"


def reachable(ids, linked):
    """Smallest id that links reach, for each id."""
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


@pytest.mark.parametrize("masks,bucket_rows", [(deletion_variants, 16384), (deletion_variants, 8), (equal_blocks, 16384), (equal_blocks, 8)])
def test_links_connect_all_close_fingerprints(spark, masks, bucket_rows):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(5)]
    bits = {c for c in centres} | {centres[k % 5] ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))) for k in range(200)}
    bits = np.array(sorted(bits), np.uint64)
    rows = spark.createDataFrame(pd.DataFrame({"id": range(len(bits)), "bits": bits.view(np.int64)}))
    found = connected_components(hamming_links(rows, 3, masks, bucket_rows=bucket_rows)).toPandas()
    near = [(i, j) for i in range(len(bits)) for j in range(i) if int(bits[i] ^ bits[j]).bit_count() <= 3]
    want = reachable(range(len(bits)), near)
    got = {i: i for i in range(len(bits))} | dict(zip(found["id"], found["component"]))
    assert got == want


def test_fingerprint_by_definition():
    for text in ("One two three four five two three four", "a b", "A", "", None, " \t\n", "é É x y z"):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        assert fingerprint(text, 3) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_of_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text, None, None), (2, text + " more", "en", "x"), (9, text, "en", "x"), (9, text, "en", "x"), (7, None, None, None), (8, "", None, None), (None, text, None, None)]
    got = near_duplicates(spark.createDataFrame(rows, DOCS).withColumnRenamed("lang", "component_id")).toPandas()
    groups = got.dropna().groupby("doc_id")["component_id"].first().to_dict()
    assert len(got) == len(rows) and groups[7] == groups[8] == 7 and groups[5] == groups[9]
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_edit_distance():
    def plain(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a):
            new = [i + 1]
            for j, y in enumerate(b):
                new.append(min(new[-1] + 1, row[j + 1] + 1, row[j] + (x != y)))
            row = new
        return row[-1]

    rng = random.Random(1)
    for _ in range(300):
        a, b = (bytes(rng.choices(range(4), k=rng.randint(0, 12))) for _ in range(2))
        assert edit_distance(a, b) == plain(a, b)
    sides = [[np.array(rng.choices(range(5), k=rng.randint(1, 64)), np.uint16) for _ in range(200)] for _ in range(2)]
    assert edit_distances(*sides).tolist() == [plain(a, b) for a, b in zip(*sides)]


def test_repeated_lines_go(spark):
    long = "the quick brown fox jumps over the lazy dog " * 6
    rows = [(1, f"first text here\n{long}\nyes", "en", "a"), (2, f"{long.upper()}\nyes\nsomething else that is only here", "en", "a"),
            (3, f"{long}cat\nan own line of several words", "en", "a"), (4, None, None, None), (5, "", None, None), (None, long, None, None)]
    got = {r.doc_id: r for r in dedup_lines(spark.createDataFrame(rows, DOCS).withColumnRenamed("lang", "lines")).collect()}
    assert got[1].text == rows[0][1] and got[1].lines_removed == 0
    assert got[2].text == "yes\nsomething else that is only here"
    assert got[3].text == "an own line of several words"
    assert got[4].text is None and got[5].text == "" and got[None].text == long
    assert dedup_lines(spark.createDataFrame([], DOCS)).count() == 0


def test_line_dedup_keeps_other_columns(spark):
    rows = [(1, "a line of five words\nb", 1, 2, 3, 4), (2, "a line of five words\nc", 5, 6, 7, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id int, _lines int, `a.b` int, lines_removed int")
    got = dedup_lines(docs)
    assert got.columns == ["doc_id", "text", "_id", "_lines", "a.b", "lines_removed"]
    assert sorted(map(tuple, got.collect())) == [(1, rows[0][1], 1, 2, 3, 0), (2, "c", 5, 6, 7, 1)]

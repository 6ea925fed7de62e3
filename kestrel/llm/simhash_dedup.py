"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.llm.hamming import deletion_variants, hamming_links
from kestrel.llm.store import stored
from kestrel.llm.words import bit_counts, packed

SHINGLES_AT_ONCE = 1 << 16

HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, unsigned; 0 if it has no word.

    Words are split at ASCII white space, after lower-casing A-Z.  A text with
    fewer words than a shingle is one shingle.  A bit is set if over half of
    the shingles' hashes, repeats included, have it set.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    first = np.append(0, ends[:-1] + 1)
    width = min(shingle_words, len(words))
    first, ends = first[:len(words) - width + 1], ends[width - 1:]
    counts = np.zeros((1, 64), np.int64)
    for k in range(0, len(first), SHINGLES_AT_ONCE):
        spans = zip(first[k:k + SHINGLES_AT_ONCE].tolist(), ends[k:k + SHINGLES_AT_ONCE].tolist())
        shingles = [joined[a:b] for a, b in spans]
        hashes = np.array(list(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))), np.uint64)
        counts += bit_counts(hashes, np.array([0]))
    return int(packed(2 * counts > len(first))[0])


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """Rows (doc_id, fingerprint, component_id), one for each row of ``docs``.

    Documents link if their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest doc_id that links reach.  Null and empty
    texts have fingerprint 0 and link like any other.  A row without doc_id
    gets the component of its fingerprint, which is null if no row with that
    fingerprint has a doc_id.
    """

    @F.pandas_udf("long")
    def fingerprints(text: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in text], np.uint64).view(np.int64))

    prints = stored(docs.select("doc_id", fingerprints("text").alias("bits")), "fingerprints")
    # Equal fingerprints are one row from here on, known by its smallest doc_id.
    distinct = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    groups = connected_components(hamming_links(distinct, distance, deletion_variants))
    named = distinct.join(groups, "id", "left").select("bits", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")

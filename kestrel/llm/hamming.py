"""Links between 64-bit fingerprints that differ in few bits.

Fingerprints are dealt into buckets such that any two within the distance
share at least one; a bucket's rows meet in one task, which returns a spanning
forest of the links it finds, so a group of n close fingerprints yields n - 1
rows, not n * n.  A bucket with more rows than ``BUCKET_ROWS`` is not searched:
its rows are dealt again by the bits that have not been used yet, as often as
needed.  No link is lost, and no task holds more than one such bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.store import stored
from kestrel.llm.words import mixed

BUCKET_ROWS = 16_384

SCHEMA = "linked boolean, bucket long, free long, id long, bits long, payload binary, other long"

#: Takes the unused bits and the distance; returns (bits to agree on, bits still unused) for each bucket of a row.
Masks = Callable[[np.ndarray, int], list[tuple[int, int]]]


def _mask(places) -> int:
    return sum(1 << int(b) for b in places)


def equal_blocks(places: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """One more block than bits may differ, so at least one block is equal."""
    blocks = [_mask(b) for b in np.array_split(places, distance + 1)]
    return [(b, _mask(places) & ~b) for b in blocks]


def deletion_variants(places: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """So few segments that one of them differs in one bit at most.

    Each variant of a segment leaves out one of its bits; two segments that
    differ in that bit alone agree in the variant.
    """
    out = []
    for segment in np.array_split(places, distance // 2 + 1):
        whole = _mask(segment)
        out += [(whole & ~(1 << int(b)), _mask(places) & ~whole) for b in segment] or [(0, 0)]
    return out


def _dealt(rows: pd.DataFrame, masks: Masks, distance: int) -> Iterator[pd.DataFrame]:
    """Each row once for each of its buckets; the rows have the same unused bits."""
    free = int(rows["free"].iloc[0]) & (2**64 - 1)
    bits, bucket = rows["bits"].to_numpy().view(np.uint64), rows["bucket"].to_numpy().view(np.uint64)
    for k, (mask, left) in enumerate(masks(np.array([b for b in range(64) if free >> b & 1]), distance)):
        key = mixed(mixed(bucket + np.uint64(k + 1)) ^ mixed((bits & np.uint64(mask)) + np.uint64(1)))
        yield rows.assign(bucket=key.view(np.int64), free=np.array([left], np.uint64).view(np.int64)[0])


def _forest(rows: pd.DataFrame, distance: int, similar: Callable[[bytes, bytes], bool] | None) -> pd.DataFrame:
    """Links that connect, within each bucket, what links of the bucket connect."""
    bucket, bits, payload = rows["bucket"].to_numpy(), rows["bits"].to_numpy().view(np.uint64), rows["payload"].tolist()
    last = np.append(np.flatnonzero(bucket[1:] != bucket[:-1]) + 1, len(bucket))
    end = np.repeat(last, np.diff(np.append(0, last)))
    root = np.arange(len(rows))

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    found: list[tuple[int, int]] = []
    at, step = np.arange(len(rows)), 1
    while (at := at[at + step < end[at]]).size:
        near = at[root[at] != root[at + step]]
        near = near[np.bitwise_count(bits[near] ^ bits[near + step]) <= distance]
        for i in near.tolist():
            a, b = top(i), top(i + step)
            if a != b and (similar is None or similar(payload[i], payload[i + step])):
                root[max(a, b)] = min(a, b)
                found.append((i, i + step))
        if near.size:
            while (root != (up := root[root])).any():
                root = up
        step += 1
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return rows.iloc[pairs[:, 0]].assign(linked=True, payload=None, other=rows["id"].to_numpy()[pairs[:, 1]])


def hamming_links(rows: DataFrame, distance: int, masks: Masks,
                  similar: Callable[[bytes, bytes], bool] | None = None, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Pairs (id, other) that connect all ids linked by fingerprints within ``distance`` bits.

    rows: id long, bits long, and a binary payload if ``similar`` is to confirm
    each link from both payloads.  Null ids or bits take no part.
    """

    def first(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                yield from _dealt(part, masks, distance)

    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by bucket; the last bucket of a part stays until its rows are complete or too many."""
        held, overfull = None, None
        for part in parts:
            if overfull is not None:
                more = (part["bucket"] == overfull).to_numpy()
                if more.any():
                    yield from _dealt(part[more], masks, distance)
                    part = part[~more]
            if not len(part):
                continue
            rows = part if held is None else pd.concat([held, part], ignore_index=True)
            held, overfull = None, None
            bucket = rows["bucket"].to_numpy()
            cut = int(np.searchsorted(bucket, bucket[-1]))
            yield from settle(rows.iloc[:cut])
            held = rows.iloc[cut:]
            if len(held) > bucket_rows:
                if held["free"].iloc[0]:
                    overfull = bucket[-1]
                    yield from _dealt(held, masks, distance)
                    held = None
                else:  # nothing is left to tell these rows apart by: one row stands for those linked to it
                    links = _forest(held, distance, similar)
                    yield links
                    held = held[~held["id"].isin(links["other"])]
        if held is not None:
            yield from settle(held)

    def settle(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        if not len(rows):
            return
        size = rows.groupby("bucket", sort=False)["id"].transform("size").to_numpy()
        full = (size > bucket_rows) & (rows["free"] != 0).to_numpy()
        for _, group in rows[full].groupby("bucket", sort=False):
            yield from _dealt(group, masks, distance)
        yield _forest(rows[(size > 1) & ~full], distance, similar)

    payload = F.col("payload") if similar else F.lit(None).cast("binary")
    todo = rows.where("id is not null and bits is not null").select(
        F.lit(False).alias("linked"), F.lit(0).cast("long").alias("bucket"), F.lit(-1).cast("long").alias("free"),
        "id", "bits", payload.alias("payload"), F.lit(0).cast("long").alias("other")).mapInPandas(first, SCHEMA)
    links = None
    while True:
        out = stored(todo.repartition("bucket").sortWithinPartitions("bucket", "id").mapInPandas(search, SCHEMA), "links")
        found = out.where("linked").select("id", "other")
        links = found if links is None else links.unionByName(found)
        todo = out.where("not linked")
        if todo.isEmpty():
            return links

"""Documents that hold benchmark items, word for word or with other numbers, names or units."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.store import stored
from kestrel.llm.words import Words, windows, words_of

WINDOW = 5
LITERAL_WORDS = 3

#: Measures that stand after a number.
UNITS = ("mm cm m km mg g kg t ml l s min h kb mb gb tb w kw v a inch inches foot feet yard yards mile miles ounce ounces "
         "pound pounds gallon gallons metre metres meter meters kilometre kilometres kilometer kilometers gram grams "
         "kilogram kilograms litre litres liter liters second seconds minute minutes hour hours day days week weeks "
         "month months year years dollar dollars euro euros cent cents percent")

#: Rows beyond which the benchmark's windows are no longer sent to every executor (about 40 bytes each).
BROADCAST_ROWS = 1_000_000

#: Leading bits of a window's hash by which most windows that no item has are dropped at once.
SIEVE_BITS = 22

NUMBER, NAME, UNIT = np.uint64(1), np.uint64(2), np.uint64(3)


def _hashes(words: str) -> np.ndarray:
    return np.concatenate([w.hashes for w in words_of(pa.array([words]))])


def template(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Which words stay, and their hashes with a placeholder for each number, name and unit.

    A number may hold points and commas; a unit is a measure after a number; a
    name is a capitalised word that does not begin a sentence.
    """
    data, start, end = words.data, words.start, words.end
    digits = np.append(0, np.cumsum((data >= ord("0")) & (data <= ord("9"))))
    number = digits[end] - digits[start] == end - start
    follows = np.append(False, words.text[1:] == words.text[:-1])
    before = np.where(start > 0, data[start - 1], 0)
    joined = number & follows & np.append(False, number[:-1] & (start[1:] - end[:-1] == 1)) & np.isin(before, [ord("."), ord(",")])
    capital = (data[start] >= ord("A")) & (data[start] <= ord("Z"))
    second = np.where(start > 1, data[start - 2], 0)
    name = capital & follows & (before == ord(" ")) & ~np.isin(second, [ord(c) for c in ".!?:;\n\""])
    unit = follows & np.append(False, number[:-1]) & np.isin(words.hashes, _hashes(UNITS))
    canonical = np.select([number, unit, name], [NUMBER, UNIT, NAME], words.hashes)
    return ~joined, canonical


def sieve(items: DataFrame) -> np.ndarray:
    """For all leading bits of a hash, whether a window of ``items`` has them."""
    found = np.zeros(1 << SIEVE_BITS, bool)
    found[items.select(F.shiftrightunsigned("window", 64 - SIEVE_BITS).alias("bits")).distinct().toPandas()["bits"].to_numpy(np.int64)] = True
    return found


def passed(hashes: np.ndarray, wanted: np.ndarray | None) -> np.ndarray:
    return np.ones(len(hashes), bool) if wanted is None else wanted[hashes >> np.uint64(64 - SIEVE_BITS)]


def literal_windows(texts: DataFrame, key: str, widths: list[int], whole: bool = False, wanted: np.ndarray | None = None) -> DataFrame:
    """Each text's windows of as many consecutive words as ``widths`` say, in lower case.

    whole: windows of fewer than ``WINDOW`` words count only if they are the
    whole text.  wanted: a ``sieve`` that windows must pass.
    """

    def found(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            ids = part.column(key).cast(pa.int64())
            for words in words_of(pc.utf8_lower(part.column("text"))):
                sizes = np.bincount(words.text, minlength=len(words.bounds))
                for width in widths:
                    hashes, at = windows(words.hashes, words.text, width)
                    good = passed(hashes, wanted)
                    if whole and width < WINDOW:
                        good &= sizes[words.text[at]] == width
                    hashes, at = hashes[good], at[good]
                    text = words.text[at]
                    yield pa.RecordBatch.from_arrays([
                        ids.take(pa.array(words.first + text)), pa.array((at - np.searchsorted(words.text, text)).astype(np.int32)),
                        pa.array(hashes.view(np.int64)), pa.array(np.full(len(at), width, np.int32))], [key, "place", "window", "width"])

    return texts.select(key, "text").mapInArrow(found, f"{key} long, place int, window long, width int")


def template_windows(texts: DataFrame, key: str, width: int = WINDOW, literals: int = LITERAL_WORDS, wanted: np.ndarray | None = None) -> DataFrame:
    """Each text's windows of ``width`` template words, with what stands at both ends.

    Windows of fewer than ``literals`` words beside placeholders say too little
    and are left out.  first, last: hash of the word itself; first_slot,
    last_slot: whether a placeholder stands for it.  wanted: a ``sieve`` that
    windows must pass.
    """

    def found(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            ids = part.column(key).cast(pa.int64())
            for words in words_of(part.column("text")):
                if not len(words.start):
                    continue
                stays, canonical = template(words)
                canonical, text, raw = canonical[stays], words.text[stays], words.hashes[stays]
                slot = canonical <= UNIT
                hashes, at = windows(canonical, text, width)
                slots = np.append(0, np.cumsum(slot))
                enough = (width - (slots[at + width] - slots[at]) >= literals) & passed(hashes, wanted)
                hashes, at = hashes[enough], at[enough]
                place = at - np.searchsorted(text, text[at])
                yield pa.RecordBatch.from_arrays([
                    ids.take(pa.array(words.first + text[at])), pa.array(place.astype(np.int32)), pa.array(hashes.view(np.int64)),
                    pa.array(raw[at].view(np.int64)), pa.array(raw[at + width - 1].view(np.int64)),
                    pa.array(slot[at]), pa.array(slot[at + width - 1])], [key, "place", "window", "first", "last", "first_slot", "last_slot"])

    return texts.select(key, "text").mapInArrow(
        found, f"{key} long, place int, window long, first long, last long, first_slot boolean, last_slot boolean")


def literal_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows (doc_id, item_id, containment): the share of an item's windows that stand in a document word for word."""
    items = stored(literal_windows(benchmark, "item_id", list(range(1, WINDOW + 1)), whole=True), "benchmark-words")
    sizes = items.groupBy("item_id").agg(F.countDistinct("place").alias("windows"))
    small = items.count() <= BROADCAST_ROWS
    widths = sorted(r.width for r in items.select("width").distinct().collect())
    texts = literal_windows(docs, "doc_id", widths, wanted=sieve(items) if small else None).select("doc_id", "window", "width").distinct()
    items = items.select("item_id", F.col("place").alias("item_place"), "window", "width").distinct()
    held = texts.join(F.broadcast(items) if small else items, ["window", "width"]).groupBy("doc_id", "item_id").agg(
        F.countDistinct("item_place").alias("held"))
    return held.join(sizes, "item_id").select("doc_id", "item_id", (F.col("held") / F.col("windows")).alias("containment"))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, containment: float = 0.8) -> DataFrame:
    """Rows (doc_id, item_id, containment) for each benchmark item that a document holds.

    An item is held if at least ``containment`` of its windows stand in the
    document, either word for word in any case, or as templates.  An item
    shorter than a window must stand there as a whole.  Templates count only if, along the stretch of text they
    belong to, each number, name or unit of the item has one value throughout:
    a question with new values still leaks, a text of the same form with values
    at random does not.  Null texts and texts without words never match;
    repeated rows count once.
    """
    benchmark = benchmark.where("text is not null")
    items = stored(template_windows(benchmark, "item_id"), "benchmark-windows")
    sizes = items.groupBy("item_id").agg(F.countDistinct("place").alias("windows"))
    items = items.select("item_id", F.col("place").alias("item_place"), "window", F.col("first").alias("item_first"),
                         F.col("last").alias("item_last"), F.col("first_slot").alias("a"), F.col("last_slot").alias("b"))
    small = items.count() <= BROADCAST_ROWS
    texts = template_windows(docs, "doc_id", wanted=sieve(items) if small else None).select("doc_id", "place", "window", "first", "last")
    hits = stored(texts.join(F.broadcast(items) if small else items, "window").withColumn("diagonal", F.expr("place - item_place")),
                  "benchmark-hits")
    stretch = ["doc_id", "item_id", "diagonal"]
    values = hits.where("a or b").select(*stretch, F.explode(F.expr(
        "filter(array(if(a, struct(item_first as slot, first as value), null), if(b, struct(item_last as slot, last as value), null)), x -> x is not null)"
    )).alias("x")).select(*stretch, "x.*")
    mixed = values.groupBy(*stretch, "slot").agg(F.expr("min(value) <> max(value)").alias("mixed")).where("mixed").select(*stretch).distinct()
    same = [F.col(f"h.{c}").eqNullSafe(F.col(f"m.{c}")) for c in stretch]
    held = hits.alias("h").join(mixed.alias("m"), same, "left_anti").groupBy("doc_id", "item_id").agg(F.countDistinct("item_place").alias("held"))
    held = held.join(sizes, "item_id").select("doc_id", "item_id", (F.col("held") / F.col("windows")).alias("containment"))
    return held.unionByName(literal_leaks(docs, benchmark)).where(F.col("containment") >= containment).groupBy("doc_id", "item_id").agg(
        F.max("containment").alias("containment"))

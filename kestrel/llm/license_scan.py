"""Licence notices in texts, found by votes of word pairs for places."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.store import stored
from kestrel.llm.words import windows, words_of

PAIR = 2

#: Names of licences; each of these phrases is a notice wherever its words stand together.
PHRASES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]

#: Wordings that may be changed a little; 65 words at most.
NOTICES = [
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "licensed under the apache license version 2 0"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("lgpl", "gnu lesser general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl", "subject to the terms of the mozilla public license"),
    ("cc-by", "licensed under cc by 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by", "creative commons attribution license"),
]


def word_pairs(docs: DataFrame) -> DataFrame:
    """A row (doc_id, place, pair) for each two consecutive words, and one with n_words for each text."""

    def pairs(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            ids = part.column("doc_id").cast(pa.int64())
            for words in words_of(part.column("text")):
                texts = len(words.bounds) - 1
                first = np.searchsorted(words.text, np.arange(texts + 1))
                hashes, at = windows(words.hashes, words.text, PAIR)
                text = np.append(words.text[at], np.arange(texts))
                none = np.append(np.zeros(len(at), bool), np.ones(texts, bool))
                yield pa.RecordBatch.from_arrays([
                    ids.take(pa.array(words.first + text)),
                    pa.array(np.append(at, np.zeros(texts, np.int64)) - first[text] * ~none, mask=none),
                    pa.array(np.append(hashes, np.zeros(texts, np.uint64)).view(np.int64), mask=none),
                    pa.array(np.append(np.zeros(len(at), np.int64), np.diff(first)), mask=~none)], ["doc_id", "place", "pair", "n_words"])

    return docs.select("doc_id", "text").mapInArrow(pairs, "doc_id long, place long, pair long, n_words long")


def license_spans(docs: DataFrame, phrases: Sequence[tuple[str, str]] = PHRASES, notices: Sequence[tuple[str, str]] = NOTICES,
                  least: float = 0.85, slack: int = 2) -> DataFrame:
    """Rows (doc_id, n_words, spans), one for each doc_id.

    spans: array of (label, phrase boolean, first_word, last_word, score).
    Each word pair of a text that a template has votes for the place where the
    template would begin.  If a template has all its pairs at one place, its
    words stand there one after the other.  For ``notices``, places up to
    ``slack`` words apart are merged, and the stretch counts if it has at least
    ``least`` of the template's pairs and is no longer than the template by a
    half.  Null texts have no words; rows with the same doc_id are taken as
    copies of one document.
    """
    spark = docs.sparkSession
    texts = [(label, t, True) for label, t in phrases] + [(label, t, False) for label, t in notices]
    rows = []
    for words in words_of(pa.array([t for _, t, _ in texts])):
        hashes, at = windows(words.hashes, words.text, PAIR)
        first = np.searchsorted(words.text, words.text[at])
        rows += [(int(h), int(t), int(p)) for h, t, p in zip(hashes.view(np.int64), words.text[at], at - first)]
    pairs = spark.createDataFrame(rows, "pair long, template int, template_place int")
    template = F.create_map(*[F.lit(x) for i, (label, t, phrase) in enumerate(texts) for x in (i, f"{label} {int(phrase)} {len(t.split()) - 1}")])

    found = stored(word_pairs(docs).join(F.broadcast(pairs), "pair", "left").where("template is not null or n_words is not null").select(
        "doc_id", "n_words", "template", (F.col("place") - F.col("template_place")).alias("start"), "template_place"), "license-votes")
    named = F.split(template[F.col("template")], " ")
    votes = found.where("template is not null").groupBy("doc_id", "template", "start").agg(
        F.expr("bit_or(shiftleft(1L, template_place))").alias("votes")).select(
        "*", named[0].alias("label"), (named[1] == "1").alias("phrase"), named[2].cast("int").alias("pairs"))
    exact = votes.where("bit_count(votes) = pairs").select(
        "doc_id", "label", "phrase", F.col("start").alias("first_word"), (F.col("start") + F.col("pairs")).alias("last_word"), F.lit(1.0).alias("score"))
    order = Window.partitionBy("doc_id", "template").orderBy("start")
    merged = votes.where("not phrase").withColumn("apart", F.expr("start") - F.lag("start").over(order)).withColumn(
        "stretch", F.sum(F.when(F.col("apart") <= slack, 0).otherwise(1)).over(order)).groupBy("doc_id", "template", "stretch").agg(
        F.first("label").alias("label"), F.first("pairs").alias("pairs"), F.min("start").alias("first_word"), F.max("start").alias("to"),
        F.expr("bit_or(votes)").alias("votes")).withColumn("score", F.expr("bit_count(votes) / pairs")).where(
        (F.col("score") >= least) & (F.col("score") < 1) & (F.expr("2 * (to - first_word) <= pairs"))).select(
        "doc_id", "label", F.lit(False).alias("phrase"), "first_word", (F.col("to") + F.col("pairs")).alias("last_word"), "score")
    spans = exact.unionByName(merged).select("doc_id", F.lit(None).cast("long").alias("n_words"), F.struct("label", "phrase", "first_word", "last_word", "score").alias("span"))
    sizes = found.where("n_words is not null").select("doc_id", "n_words", F.lit(None).cast(spans.schema["span"].dataType).alias("span"))
    return sizes.unionByName(spans).groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.collect_list("span").alias("spans"))

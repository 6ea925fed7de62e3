"""Document quality without labels: overlapping heuristics, their estimated accuracies, and a linear scorer."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.words import mixed, windows, words_of

BUCKETS = 512
GOOD, BAD, SILENT = 1, 0, -1

#: Kinds of bytes: lower case, capitals, digits, space, line break, letters beyond ASCII; every other sign is its own kind.
KIND = np.arange(256, dtype=np.uint64)
for _kind, _bytes in enumerate([range(ord("a"), ord("z") + 1), range(ord("A"), ord("Z") + 1), range(ord("0"), ord("9") + 1), range(128, 256)]):
    KIND[list(_bytes)] = 128 + _kind

SIGNS = [ord(c) for c in "#*$%&|<>{}[]\\^~_=+"]
STOPS = [ord(c) for c in ".!?"]

NEVER = (np.inf, -np.inf)

#: For each heuristic: the measure it looks at, where texts are good, and where they are bad; it is silent elsewhere.
LABELLERS = {
    "signs": ("signs", NEVER, (0.3, np.inf)),
    "capitals": ("capitals", NEVER, (1.5, np.inf)),
    "echoes": ("echoes", NEVER, (0.2, np.inf)),
    "pairs": ("pairs", NEVER, (0.0, 0.5)),
    "letters": ("letters", NEVER, (0.0, 0.9)),
    "plain_ends": ("plain_ends", (0.9, 1.0), (0.0, 0.7)),
    "variety": ("variety", (0.45, np.inf), (0.0, 0.25)),
    "sentences": ("sentences", NEVER, (0.6, np.inf)),
}
SHORT = 10  # texts of fewer words say too little for any heuristic


def _distinct(hashes: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """How many different hashes each text has."""
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.append(True, (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1]))[:len(text)]
    return np.bincount(text[new], minlength=texts)


def measured(column: pa.Array, features: bool = True) -> Iterator[tuple[int, np.ndarray, np.ndarray | None]]:
    """For pieces of a text column: index of the first text, the heuristics' votes, and hashed features.

    The features are sequences of three kinds of bytes, and words that repeat
    the one before, each counted in one of ``BUCKETS`` places and scaled to unit length.
    """
    for words in words_of(column):
        texts, data, bounds = len(words.bounds) - 1, words.data, words.bounds

        def share(hits: np.ndarray, at: np.ndarray, of: np.ndarray) -> np.ndarray:
            return np.diff(np.append(0, np.cumsum(hits))[at]) / np.maximum(of, 1)

        first = np.searchsorted(words.text, np.arange(texts + 1))
        n = np.diff(first)
        space, letter = data <= 32, KIND[data] != data
        plain = letter & ((data < 65) | (data > 90)) | np.isin(data, [ord(","), ord(".")])
        spaces = np.diff(np.append(0, np.cumsum(space))[bounds])
        echo = np.append(False, (words.hashes[1:] == words.hashes[:-1]) & (words.text[1:] == words.text[:-1]))[:len(words.hashes)]
        pairs, at = windows(words.hashes, words.text, 2)
        new, new_pairs = _distinct(words.hashes, words.text, texts), _distinct(pairs, words.text[at], texts)
        values = {
            "signs": share(np.isin(data, SIGNS), bounds, n), "capitals": share((data >= 65) & (data <= 90), bounds, n),
            "echoes": share(echo, first, n),
            "letters": share(letter, bounds, np.diff(bounds) - spaces), "plain_ends": share(space & np.append(False, plain[:-1])[:len(data)], bounds, spaces),
            "pairs": np.where(n > 1, new_pairs / np.maximum(n - 1, 1), 1.0),
            "variety": new / np.maximum(n, 1) * np.sqrt(np.maximum(n, 100) / 100), "sentences": share(np.isin(data, STOPS), bounds, n),
        }
        votes = np.full((texts, len(LABELLERS)), SILENT, np.int64)
        for k, (name, good, bad) in enumerate(LABELLERS.values()):
            votes[(values[name] >= good[0]) & (values[name] <= good[1]), k] = GOOD
            votes[(values[name] >= bad[0]) & (values[name] <= bad[1]), k] = BAD
        votes[n < SHORT] = SILENT

        if not features:
            yield words.first, votes, None
            continue
        kinds, text = KIND[data], np.repeat(np.arange(texts), np.diff(bounds))
        inside = np.flatnonzero(text[2:] == text[:-2]) if len(text) > 2 else np.empty(0, np.int64)
        grams = mixed(kinds[inside] << np.uint64(16) | kinds[inside + 1] << np.uint64(8) | kinds[inside + 2]) % np.uint64(BUCKETS)
        # a repeated word weighs as much as the five or so sequences within a word
        place = np.append(text[inside] * BUCKETS + grams.astype(np.int64), np.repeat(words.text[echo] * BUCKETS, 5))
        counts = np.sqrt(np.bincount(place, minlength=texts * BUCKETS).reshape(texts, BUCKETS)).astype(np.float32)
        yield words.first, votes, counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)


def labeller_model(votes: np.ndarray, counts: np.ndarray, steps: int = 200) -> np.ndarray:
    """Chance that each pattern of votes belongs to a good text, by expectation-maximisation.

    votes: the distinct patterns, counts: texts with each.  Heuristics are taken
    to vote independently of each other, each with its own chances of saying
    good, bad or nothing on good texts and on bad ones.
    """
    says = np.stack([votes == GOOD, votes == BAD, votes == SILENT])
    good = (says[0].sum(1) + 1) / ((votes != SILENT).sum(1) + 1.5)
    for _ in range(steps):
        logs = []
        for weight in (counts * (1 - good), counts * good):
            chances = ((weight[:, None] * says).sum(1) + 1) / (weight.sum() + 3)
            logs.append(np.log(weight.sum() + 1) + (says * np.log(chances)[:, None]).sum((0, 2)))
        good = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
    return good


def fit_scorer(features: np.ndarray, chance: np.ndarray, ridge: float = 1e-5, steps: int = 1000) -> np.ndarray:
    """Logistic regression on soft labels, by accelerated gradient descent; the last weight is the constant."""
    rows = np.column_stack([features, np.ones(len(features), np.float32)]).astype(np.float32)
    weights = ahead = np.zeros(rows.shape[1], np.float32)
    for k in range(steps):
        slope = rows.T @ (1 / (1 + np.exp(-rows @ ahead)) - chance) / len(rows) + ridge * ahead
        weights, before = ahead - 2 * slope, weights
        ahead = weights + k / (k + 3) * (weights - before)
    return weights


def quality_scores(docs: DataFrame, sample_rows: int = 8000, threshold: float = 0.5) -> DataFrame:
    """Rows (doc_id, score, kept), one for each document; score is the chance that the text is good.

    The accuracies of the heuristics come from the votes on all documents; the
    scorer is fitted to about ``sample_rows`` random documents, each with its
    estimated chance as label.  Null and empty texts score 0; an empty table
    gives an empty result.
    """
    names = list(LABELLERS)

    def votes_of(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            sampled = "sampled" in part.schema.names
            for _, votes, features in measured(part.column("text"), sampled):
                columns = [pa.array(v) for v in votes.T]
                if sampled:
                    columns.append(pa.array([f.tobytes() for f in features], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names + ["features"] * sampled)

    kinds = ", ".join(f"{n} long" for n in names)
    patterns = docs.select("text").mapInArrow(votes_of, kinds).groupBy(*names).count().toPandas()
    total = int(patterns["count"].sum())
    if not total:
        return docs.selectExpr("doc_id", "0D as score", "false as kept")
    good = labeller_model(patterns[names].to_numpy(), patterns["count"].to_numpy(float))
    chance = dict(zip(map(tuple, patterns[names].to_numpy().tolist()), good))
    sample = docs.sample(min(1.0, sample_rows / total), 7).select("text", F.lit(True).alias("sampled"))
    rows = sample.mapInArrow(votes_of, f"{kinds}, features binary").toPandas()
    weights = fit_scorer(np.frombuffer(b"".join(map(bytes, rows["features"])), np.float32).reshape(-1, BUCKETS),
                         np.array([chance[tuple(v)] for v in rows[names].to_numpy().tolist()], np.float32))

    def scored(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            ids = part.column("doc_id").cast(pa.int64())
            for first, _, features in measured(part.column("text")):
                score = np.where(features.any(1), 1 / (1 + np.exp(-(features @ weights[:-1] + weights[-1]).astype(float))), 0.0)
                yield pa.RecordBatch.from_arrays([ids.slice(first, len(score)), pa.array(score), pa.array(score >= threshold)], ["doc_id", "score", "kept"])

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double, kept boolean")

"""Quality rules: fixed limits on text statistics, and outliers by robust covariance.

DataFrame functions only; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.store import stored

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 5

#: What a document is judged by, and the least standard deviation each is taken to have.
STATISTICS: dict[str, tuple[Callable[[], Column], float]] = {
    "word_length": (lambda: F.log(F.col("word_chars") / F.col("n_words")), 0.1),
    "symbols": (lambda: F.sqrt(F.col("n_symbols") / F.col("n_words")), 0.05),
    "capitals": (lambda: F.sqrt(F.col("n_capitals") / F.col("n_words")), 0.1),
    "repeats": (lambda: F.sqrt(F.col("n_repeat_words") / F.col("n_words")), 0.1),
}
MEDIAN_CHI2 = 3.357  # median of the chi-square distribution with len(STATISTICS) degrees of freedom


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, and only if it is needed."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of five words that occurs twice or more."""

    def covered(starts: Column) -> Column:
        """Words in windows that begin at these ascending places."""
        steps = F.zip_with(starts, F.slice(starts, 2, F.size(starts)), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def found(sorted_windows: Column) -> Column:
        """Places of windows that equal a neighbour in sorted order."""
        after = F.slice(sorted_windows, 2, F.size(sorted_windows))
        pairs = F.filter(F.zip_with(sorted_windows, after, lambda a, b: F.when(a["w"] == b["w"], F.array(a["i"], b["i"]))), lambda p: p.isNotNull())
        return F.sort_array(F.array_distinct(F.flatten(pairs)))

    def count(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_let(_let(placed, found), covered))

    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) < 2 * WINDOW - 4, 0).otherwise(_let(_let(hashes, windows), count)).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and n_capitals (long); null text has no words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return (docs.withColumn("_words", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
            .withColumn("n_words", F.size("_words").cast("long"))
            .withColumn("word_chars", (F.length(text) - F.regexp_count(text, F.lit(SPACE))).cast("long"))
            .withColumn("n_symbols", F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"))
            .withColumn("n_dup_lines", _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"))
            .withColumn("n_repeat_words", repeated_words(F.col("_words")))
            .withColumn("n_capitals", F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long"))
            .drop("_words"))


def _distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance from a group's centre, by its lower triangular factor."""
    solved: list[Column] = []
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"mean_{i}")
        for j, z in enumerate(solved):
            rest = rest - F.col(f"factor_{i}_{j}") * z
        solved.append(rest / F.col(f"factor_{i}_{i}"))
    return sum((z * z for z in solved[1:]), solved[0] * solved[0])


def _factored(groups: DataFrame, floors: list[float]) -> DataFrame:
    """Cholesky factor of each group's covariance, from its means and mean products."""
    for i, floor in enumerate(floors):
        for j in range(i + 1):
            rest = F.col(f"product_{i}_{j}") - F.col(f"mean_{i}") * F.col(f"mean_{j}")
            for k in range(j):
                rest = rest - F.col(f"factor_{i}_{k}") * F.col(f"factor_{j}_{k}")
            value = F.sqrt(F.greatest(rest, F.lit(0.0)) + floor * floor) if i == j else rest / F.col(f"factor_{j}_{j}")
            groups = groups.withColumn(f"factor_{i}_{j}", value)
    return groups.select("group", *[c for c in groups.columns if c.startswith(("mean_", "factor_"))])


def robust_estimates(rows: DataFrame, floors: dict[str, float], steps: int = 3, pooled_rows: int = 100) -> DataFrame:
    """Centre and covariance of the densest half of each group's rows, as one row a group.

    rows: a group column and the statistics.  Starts from the half of the rows
    closest to the group's medians, then ``steps`` times fits mean and
    covariance to a half and takes the half closest to that fit, which never
    enlarges the covariance determinant.  A group is fitted as if it also held
    ``pooled_rows`` average rows of the whole table, so small groups have usable estimates.
    """
    names = list(floors)
    medians = stored(rows.groupBy("group").agg(*[F.percentile_approx(n, 0.5, 1000).alias(f"mean_{i}") for i, n in enumerate(names)]), "medians")
    groups = medians.select("*", *[F.lit(floors[n] if i == j else 0.0).alias(f"factor_{i}_{j}") for i, n in enumerate(names) for j in range(i + 1)])
    products = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    moments = {f"mean_{i}": F.col(n) for i, n in enumerate(names)} | {f"product_{i}_{j}": F.col(names[i]) * F.col(names[j]) for i, j in products}
    for _ in range(steps):
        near = rows.join(groups, "group").select("group", *names, _distance(names).alias("distance"))
        half = stored(near.groupBy("group").agg(F.percentile_approx("distance", 0.5, 1000).alias("half")), "halves")
        sums = stored(near.join(half, "group").where("distance <= half").groupBy("group").agg(
            F.count("*").alias("n"), *[F.sum(c).alias(k) for k, c in moments.items()]), "moments")
        average = sums.agg(*[(F.sum(k) / F.sum("n")).alias(k) for k in moments]).first()
        pooled = sums.select("group", *[((F.col(k) + pooled_rows * F.lit(average[k])) / (F.col("n") + pooled_rows)).alias(k) for k in moments])
        groups = stored(_factored(pooled, list(floors.values())), "estimates")
    scale = rows.join(groups, "group").groupBy("group").agg(F.percentile_approx(_distance(names), 0.5, 1000).alias("middle"))
    return stored(groups.join(scale, "group"), "estimates")


def quality_verdicts(docs: DataFrame, cutoff: float = 60.0, sure_words: int = 50) -> DataFrame:
    """A row for each document: doc_id, its statistics, base_failed, distance and kept.

    A document fails the base rules if it has under 10 words, or if over 20 %
    of its words lie in repeated five-word windows.  The others are compared
    with the documents of their language and source: ``distance`` is the
    squared Mahalanobis distance of the statistics from the group's robust
    centre, scaled to a median as of normal data, and a document is kept up to
    ``cutoff``.  Statistics of short texts vary more, so the distance of a text
    of n words counts n / (n + ``sure_words``).  Null languages and sources are
    groups of their own; documents without words have no distance.
    """
    floors = {name: floor for name, (_, floor) in STATISTICS.items()}
    measured = text_statistics(docs.select("doc_id", "text", F.to_json(F.struct("lang", "source")).alias("group"))).drop("text")
    measured = measured.withColumn("base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words"))
    measured = stored(measured.select("*", *[F.when(F.col("n_words") > 0, c()).alias(n) for n, (c, _) in STATISTICS.items()]), "statistics")
    estimates = robust_estimates(measured.where("not base_failed").select("group", *floors), floors)
    distance = _distance(list(floors)) * F.col("n_words") / (F.col("n_words") + sure_words)
    scaled = distance * MEDIAN_CHI2 / F.greatest("middle", F.lit(1.0))
    return measured.join(estimates, "group", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        scaled.alias("distance")).withColumn("kept", F.expr(f"not base_failed and coalesce(distance <= {cutoff}, true)"))

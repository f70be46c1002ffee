"""Document quality rules: exact text statistics, then robust multivariate outliers per language and source.

The minimum-covariance-determinant estimate of each group starts from medians and absolute
deviations and is refined by concentration steps: the half of the documents closest to the
current centre gives the next centre and covariance. Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import stored

WORD_GAP = r"[\x20\x09-\x0D]+"
#: What is neither a symbol, a capital nor an exclamation or question mark.
PLAIN = r"[^#*$%&|<>!?\p{Lu}]+"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
#: Up to so many different repeated windows are looked up one by one.
FEW_REPEATS = 50

#: Smallest standard deviation of each feature. It keeps the covariance regular where a group
#: hardly varies, and says which differences are too small to matter.
FEATURES = {"word_length": 0.06, "symbol_rate": 0.04, "capital_rate": 0.05, "mark_rate": 0.04, "repeat_rate": 0.08}
#: Half of a chi-square variable with five degrees of freedom lies below this value.
CHI_SQUARE_MEDIAN = 4.351


def _let(value: Column, body) -> Column:
    """Evaluate `value` once and pass it to `body`, also where `body` uses it within a lambda."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _length_without(text: str, pattern: str) -> Column:
    return F.length(F.regexp_replace(text, pattern, ""))


def _window_names(words: Column) -> Column:
    """Names of all WINDOW-word runs, from the names of the words."""
    runs = F.transform(words, lambda _, i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))))
    return F.slice(runs, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))


def _equals_neighbour(ordered: Column, item: Column, i: Column, key=lambda x: x) -> Column:
    before = F.get(ordered, F.greatest(i - 1, F.lit(0)))
    return (key(item) == key(F.get(ordered, i + 1))) | ((i > 0) & (key(item) == key(before)))


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows whose name occurs at least twice, from the names in text order."""

    def by_lookup(repeated: Column) -> Column:
        """Starts of repeated windows, for few different ones."""
        found = F.transform(windows, lambda name, i: F.when(F.array_contains(repeated, name), i))
        return F.array_compact(found)

    def by_sorting(ordered: Column) -> Column:
        """Starts of repeated windows, for any number of them."""
        found = F.filter(ordered, lambda e, i: _equals_neighbour(ordered, e, i, lambda x: x["name"]))
        return F.sort_array(F.transform(found, lambda e: e["at"]))

    def starts(repeated: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda name, i: F.struct(name.alias("name"), i.alias("at"))))
        return F.when(F.size(repeated) <= FEW_REPEATS, by_lookup(repeated)).otherwise(_let(placed, by_sorting))

    def repeated_names(ordered: Column) -> Column:
        return F.array_distinct(F.filter(ordered, lambda name, i: _equals_neighbour(ordered, name, i)))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    count = _let(_let(_let(F.sort_array(windows), repeated_names), starts), covered)
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), count).otherwise(0)


def text_statistics(documents: DataFrame) -> DataFrame:
    """Count words, characters, symbols and repetitions of every whole text.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and the FEATURES. A null
    text counts as empty. Only doc_id, lang and source are carried along, and text_id names id and text.
    """
    text = F.coalesce("text", F.lit(""))
    words = documents.select(
        "doc_id",
        F.xxhash64("doc_id", "text").alias("text_id"),
        "lang",
        "source",
        text.alias("text"),
        F.array_remove(F.split(text, WORD_GAP), "").alias("words"),
        F.regexp_replace(text, PLAIN, "").alias("signs"),
    )
    windows = _let(F.transform("words", lambda word: F.xxhash64(word)), _window_names)
    filled_lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = words.select(
        "doc_id",
        "text_id",
        "lang",
        "source",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _length_without("signs", r"[!?\p{Lu}]+").cast("long").alias("n_symbols"),
        _let(filled_lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _let(windows, _repeated_words).cast("long").alias("n_repeat_words"),
        _length_without("signs", r"\P{Lu}+").alias("capitals"),
        _length_without("signs", r"[^!?]+").alias("marks"),
    )
    chars = F.greatest("word_chars", F.lit(1))
    rate = {"symbol_rate": F.col("n_symbols"), "capital_rate": F.col("capitals"), "mark_rate": F.col("marks")}
    return counted.select(
        "*",
        F.log1p(F.col("word_chars") / F.greatest("n_words", F.lit(1))).alias("word_length"),
        *(F.sqrt(count / chars).alias(name) for name, count in rate.items()),
        F.sqrt(F.col("n_repeat_words") / F.greatest("n_words", F.lit(1))).alias("repeat_rate"),
    ).drop("capitals", "marks")


def _whitening(moments: DataFrame) -> DataFrame:
    """Add w_i_j, the inverse of the Cholesky factor of the covariance c_i_j, to each group's row."""
    size = len(FEATURES)
    for j in range(size):
        rest = {}
        for i in range(j, size):
            rest[i] = F.col(f"c_{i}_{j}")
            for k in range(j):
                rest[i] = rest[i] - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
        pivot = F.sqrt(F.greatest(rest[j], F.lit(1e-12)))
        moments = moments.withColumns({f"l_{i}_{j}": pivot if i == j else rest[i] / pivot for i in rest})
    for i in range(size):
        row = {}
        for j in range(i + 1):
            total = F.lit(1.0 if i == j else 0.0)
            for k in range(j, i):
                total = total - F.col(f"l_{i}_{k}") * F.col(f"w_{k}_{j}")
            row[f"w_{i}_{j}"] = total / F.col(f"l_{i}_{i}")
        moments = moments.withColumns(row)
    return moments.drop(*(f"{x}_{i}_{j}" for x in "cl" for i in range(size) for j in range(i + 1)))


def _distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis distance of every row from its group's centre."""
    parts = []
    for i in range(len(FEATURES)):
        part = F.lit(0.0)
        for j, name in enumerate(list(FEATURES)[: i + 1]):
            part = part + F.col(f"w_{i}_{j}") * (F.col(name) - F.col(f"m_{j}"))
        parts.append(part * part)
    return rows.join(estimates, "pool").withColumn("distance", sum(parts[1:], parts[0]))


def _median_start(rows: DataFrame) -> DataFrame:
    """Centres at the medians, and spreads from the median absolute deviations."""
    names = list(FEATURES)
    medians = rows.groupBy("pool").agg(*(F.percentile_approx(n, 0.5).alias(f"m_{i}") for i, n in enumerate(names)))
    away = rows.join(medians, "pool")
    spreads = away.groupBy("pool").agg(
        *(F.first(f"m_{i}").alias(f"m_{i}") for i in range(len(names))),
        *(F.percentile_approx(F.abs(F.col(n) - F.col(f"m_{i}")), 0.5).alias(f"s_{i}") for i, n in enumerate(names)),
    )
    weights = {f"w_{i}_{j}": F.lit(0.0) for i in range(len(names)) for j in range(i)}
    for i, floor in enumerate(FEATURES.values()):
        weights[f"w_{i}_{i}"] = 1 / F.greatest(1.4826 * F.col(f"s_{i}"), F.lit(floor))
    return spreads.withColumns(weights).drop(*(f"s_{i}" for i in range(len(names))))


def _concentrated(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """One concentration step: the closest half of each group gives its next estimate."""
    placed = _distance(rows, estimates).select("pool", "distance", *FEATURES)
    halves = placed.groupBy("pool").agg(F.percentile_approx("distance", 0.5).alias("middle"))
    close = placed.join(halves, "pool").where("distance <= middle")
    names = list(FEATURES)
    moments = close.groupBy("pool").agg(
        *(F.avg(n).alias(f"m_{i}") for i, n in enumerate(names)),
        *(F.covar_pop(a, names[j]).alias(f"c_{i}_{j}") for i, a in enumerate(names) for j in range(i + 1)),
    )
    floors = {f"c_{i}_{i}": F.col(f"c_{i}_{i}") + floor**2 for i, floor in enumerate(FEATURES.values())}
    return _whitening(moments.withColumns(floors))


def judge_documents(
    documents: DataFrame, max_distance: float = 60.0, steps: int = 4, min_group: int = 200
) -> DataFrame:
    """Return each document's statistics and whether it is kept.

    A document fails the base rules with fewer than MIN_WORDS words, or when more than
    MAX_REPEATED_PERCENT of its words lie in repeated five-word windows. The others are kept
    unless their squared Mahalanobis distance within language and source exceeds `max_distance`.
    Sources with fewer than `min_group` such documents in a language are judged together.

    Null and empty texts have no words and fail. Null languages and sources are groups of
    their own. Repeated rows are judged alike. An empty table gives an empty result.
    """
    rows = text_statistics(documents).withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
    )
    rows = stored(rows, "text-statistics")
    group = [F.coalesce("lang", F.lit("")).alias("lang_key"), F.coalesce("source", F.lit("")).alias("source_key")]
    sizes = rows.where("NOT base_failed").groupBy(*group).agg((F.count("*") >= min_group).alias("large"))
    pooled = (
        rows.select("*", *group)
        .join(sizes, ["lang_key", "source_key"], "left")
        .withColumn("pool", F.struct("lang_key", F.when(F.col("large"), F.col("source_key")).alias("source_key")))
        .withColumn("pool", F.to_json("pool"))
        .drop("lang_key", "source_key", "large")
    )
    passed = pooled.where("NOT base_failed").select("pool", *FEATURES)
    estimates = stored(_median_start(passed), "centres")
    for _ in range(steps):
        estimates = stored(_concentrated(passed, estimates), "centres")
    scale = _distance(passed, estimates).groupBy("pool").agg(
        F.greatest(F.percentile_approx("distance", 0.5) / CHI_SQUARE_MEDIAN, F.lit(1.0)).alias("scale")
    )
    judged = _distance(pooled.where("NOT base_failed"), estimates).join(scale, "pool")
    judged = judged.withColumn("distance", F.col("distance") / F.col("scale"))
    columns = ["doc_id", "text_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return judged.select(*columns, (F.col("distance") <= max_distance).alias("kept"), "distance").unionByName(
        pooled.where("base_failed").select(
            *columns, F.lit(False).alias("kept"), F.lit(None).cast("double").alias("distance")
        )
    )

"""Quality rules combined by weak supervision, in built-in functions only.

Simple rules look at a document's figures and vote for or against its quality, or
abstain.  No rule is trusted outright: expectation-maximisation estimates from the votes
alone how often each rule is right and how many documents are good, and every document
gets the posterior probability of being good.  The estimates need only the counts of
distinct vote patterns, at most three to the power of the number of rules.

Two faults are final whatever the rules say: very short texts, and texts of which a fifth
lies in repeated passages.

Results for unusual rows: a NULL or blank text has no words and fails; rows are
independent, so repeated ids give repeated rows; an empty table gives an empty one; other
columns of the input are ignored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words in a passage that counts as repeated when found twice.
WINDOW = 5
#: Rounds of expectation-maximisation; estimates settle well before.
ROUNDS = 15
#: How often a rule is taken to be right about good and about bad documents at first: few
#: good documents show a fault, and a rule knows only one of several faults.
START = (0.99, 0.3)

_SPACE = "[ \\t-\\r]+"


def _vote(value: Column, good: Column, bad: Column) -> Column:
    """1 for good, -1 for bad, 0 to abstain (also where the value is NULL)."""
    return F.when(value.isNull(), 0).when(bad, -1).when(good, 1).otherwise(0)


def rules() -> dict[str, Column]:
    """Votes by rule name, from the columns of ``figures``."""
    words = F.nullif(F.col("n_words"), F.lit(0))
    repeated = F.col("n_repeat_words") / words
    symbols = F.col("n_symbols") / words
    marked = F.col("n_symbol_runs") / words
    length = F.col("word_chars") / words
    capitals = F.col("n_capitals") / F.nullif(F.col("word_chars"), F.lit(0))
    lines = F.col("n_dup_lines") / F.nullif(F.col("n_lines"), F.lit(0))
    stops = F.col("n_stops") / words
    return {
        "repeated": _vote(repeated, repeated < 0.05, repeated > 0.15),
        "symbols": _vote(symbols, symbols < 0.02, symbols > 0.1),
        "marked": _vote(marked, marked < 0.01, marked > 0.2),
        "length": _vote(length, length.between(3, 9), (length < 2) | (length > 14)),
        "capitals": _vote(capitals, capitals < 0.1, capitals > 0.3),
        "lines": _vote(lines, (lines == 0) & (F.col("n_lines") > 1), lines > 0.3),
        "sentences": _vote(stops, stops.between(0.01, 0.35), (stops > 0.5) | (stops < 0.004)),
    }


def figures(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts per document that the rules look at."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    words, hashes = F.col("words"), F.col("hashes")
    split = documents.select(F.col(id_col).alias("id"), text.alias("text")).withColumns(
        {
            "words": F.array_remove(F.split("text", _SPACE), ""),
            "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike("[^ \\t-\\r]")),
        }
    )
    counted = split.select(
        "id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit("[#*$%&|<>]+")).cast("long").alias("n_symbol_runs"),
        F.regexp_count("text", F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        F.regexp_count("text", F.lit("[.?]")).cast("long").alias("n_stops"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(
            F.size("words") >= WINDOW,
            F.transform(F.sequence(F.lit(1), F.size("words") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW))),
        )
        .otherwise(F.array().cast("array<bigint>"))
        .alias("hashes"),
    )
    # Sorted by hash, equal windows are neighbours; their places then show which words they cover.
    repeats = F.size(F.array_distinct("hashes")) < F.size("hashes")
    sorted_ = counted.withColumn(
        "windows", F.when(repeats, F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    )

    def repeated(window: Column, i: Column) -> Column:
        neighbours = (F.get(F.col("windows"), i + step)["h"] for step in (-1, 1))
        return F.greatest(*(n.eqNullSafe(window["h"]) for n in neighbours))

    places = sorted_.withColumn("places", F.sort_array(F.transform(F.filter("windows", repeated), lambda x: x["i"])))
    covered = F.aggregate(
        F.transform("places", lambda p, k: F.least(F.coalesce(F.get(F.col("places"), k + 1) - p, F.lit(WINDOW)), F.lit(WINDOW))),
        F.lit(0),
        lambda total, n: total + n,
    )
    return places.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("hashes", "windows", "places")


def _logit(p: float) -> float:
    return math.log(p / (1 - p))


def estimate(votes: DataFrame, names: list[str]) -> tuple[float, dict[str, tuple[float, float]]]:
    """Log-odds of a good document, and what a vote for and a vote against adds to them, by rule.

    A rule has two accuracies, one for good and one for bad documents: a rule that knows
    one fault misses all others, so its vote for a document says much less than its vote
    against one.
    """
    patterns = votes.groupBy(*names).count().coalesce(1).checkpoint()
    prior, right = 0.8, dict.fromkeys(names, START)  # of good documents, of bad ones
    for _ in range(ROUNDS):
        good = posterior(_logit(prior), _weights(right))
        sums = patterns.agg(
            F.sum("count").alias("all"),
            F.sum(good * F.col("count")).alias("good"),
            *(
                F.sum(F.when(F.col(n).isin(*values), share * F.col("count")).otherwise(0.0)).alias(f"{label}_{n}")
                for n in names
                for label, values, share in (
                    ("right_good", (1,), good),
                    ("cast_good", (1, -1), good),
                    ("right_bad", (-1,), 1 - good),
                    ("cast_bad", (1, -1), 1 - good),
                )
            ),
        ).first()
        if not sums["all"]:
            break
        # A few imagined votes keep estimates off 0 and 1.
        prior = (sums["good"] + 4) / (sums["all"] + 5)
        right = {
            n: tuple(
                min(0.999, (sums[f"right_{label}_{n}"] + 5 * start) / (sums[f"cast_{label}_{n}"] + 5))
                for label, start in zip(("good", "bad"), START, strict=True)
            )
            for n in names
        }
    return _logit(prior), _weights(right)


def _weights(right: dict[str, tuple[float, float]]) -> dict[str, tuple[float, float]]:
    """What votes for and against add to the log-odds; a rule never counts against its own vote."""
    return {
        n: (max(0.0, math.log(good / (1 - bad))), min(0.0, math.log((1 - good) / bad))) for n, (good, bad) in right.items()
    }


def posterior(prior: float, weights: dict[str, tuple[float, float]]) -> Column:
    """Probability of being good, given the votes in the columns that ``weights`` names."""
    total = F.lit(prior)
    for name, (good, bad) in weights.items():
        total = total + F.when(F.col(name) == 1, good).when(F.col(name) == -1, bad).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def judge(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``id_col``, its figures, ``base_failed``, ``quality`` and ``kept``."""
    votes = rules()
    voted = figures(documents, id_col, text_col).select("*", *(v.alias(f"vote_{n}") for n, v in votes.items())).checkpoint()
    names = [f"vote_{n}" for n in votes]
    quality = posterior(*estimate(voted, names))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return voted.select(
        F.col("id").alias(id_col),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        quality.alias("quality"),
        (~failed & (quality >= 0.5)).alias("kept"),
    )

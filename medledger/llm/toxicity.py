"""Toxic passages and a toxicity score for every document.

**Learning.**  Words and word beginnings get a log-odds weight: how much more often they
occur in texts labelled toxic than in others, with counts drawn towards the overall rate
by a Dirichlet prior.  A word counts once for each pair of neighbours it occurs between,
so copies of one text add nothing.  Only weights that the counts support are kept; all
other words share the small negative weight of an ordinary word.

**Passages.**  A passage's score is the sum of its words' weights.  One linear scan finds
all maximal scoring segments: those that no longer or shorter neighbour improves on.

**Calibration.**  Weights are log-likelihood ratios, so in an ordinary text of ``n`` words
the expected number of segments that reach a score ``s`` is at most ``n * exp(-s)`` (the
extreme-value law with rate 1).  What a segment scores above ``ln n`` is evidence;
the evidence of significant segments adds up, and with the share of toxic texts among the
labelled ones it gives the probability that is returned.

Results for unusual rows: a NULL or empty text has no passages and the share of toxic
texts as its score; rows are independent, so repeated ids give repeated rows; an empty
table gives an empty one.  Labels that are NULL or whose document is missing teach
nothing; without labels of both kinds, every text scores the prior.  Of conflicting labels
of one document, the toxic one counts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medledger.llm.batches import annotate, text_slices, texts_of

#: Labelled documents that weights are learnt from, at most; which ones depends on a hash of the id.
TRAINING_DOCUMENTS = 20_000
#: Words that the prior counts for, spread over all words by their overall rate.
PRIOR_WORDS = 10_000
#: Standard errors that a weight must lie above zero.
SUPPORT = 4.0
#: Log-odds that a weight must reach; smaller ones tell languages and topics apart, not tone.
LEAST_WEIGHT = 2.0
#: Lengths of word beginnings that have weights of their own.
BEGINNINGS = (6, 5, 4)
#: Distinct words whose weight a Python worker remembers before it starts afresh.
CACHE_WORDS = 500_000

_EDGES = re.compile(r"^[\W\d_]+|[\W\d_]+$")
_WORD = re.compile(r"\S+")


def _features(word: str) -> list[str]:
    """The word and its beginnings (marked ``*``), the most specific first."""
    return [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) > n)]


@dataclass
class ToxicityModel:
    """Weights of words and word beginnings, the weight of all others, and the prior log-odds."""

    weights: dict[str, float] = field(default_factory=dict)
    ordinary: float = -0.01
    prior: float = math.log(0.05 / 0.95)

    def weight(self, word: str) -> float:
        """The most specific known weight of a piece of text without white space."""
        for name in _features(_EDGES.sub("", word.lower())):
            if name in self.weights:
                return self.weights[name] or self.ordinary
        return self.ordinary


class _Weights(dict):
    """Weights by raw piece of text, computed on first use."""

    def __init__(self, model: ToxicityModel) -> None:
        super().__init__()
        self.model = model

    def __missing__(self, piece: str) -> float:
        if len(self) > CACHE_WORDS:
            self.clear()
        found = self[piece] = self.model.weight(piece)
        return found


def maximal_segments(weights: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(start, end, score)`` of a sequence, in linear time.

    Segments are kept as a stack with the totals before and after each.  A positive run
    starts a new segment, which merges with the latest one that starts lower and ends
    lower than it; what lies between is absorbed.
    """
    totals = np.concatenate(([0.0], np.cumsum(weights, dtype=float)))
    positive = np.flatnonzero(weights > 0)
    stack: list[tuple[int, int, float, float, int]] = []  # start, end, total before, total after, lower one
    for i in positive.tolist():
        start, end, low, high = i, i + 1, totals[i], totals[i + 1]
        at = len(stack) - 1
        while True:
            while at >= 0 and stack[at][2] >= low:  # nearest segment that starts lower
                at = stack[at][4]
            if at < 0 or stack[at][3] >= high:
                break
            start, low = stack[at][0], stack[at][2]
            del stack[at:]
            at = len(stack) - 1
        stack.append((start, end, low, high, at))
    return [(s, e, float(high - low)) for s, e, low, high, _ in stack]


def judge(model: ToxicityModel, weights: np.ndarray) -> tuple[float, list[tuple[int, int, float]]]:
    """The probability that a text is toxic and its significant passages (in words)."""
    segments = maximal_segments(weights)
    chance = math.log(max(len(weights), 1))
    significant = [s for s in segments if s[2] > chance]
    if significant:
        evidence = sum(s[2] - chance for s in significant)
    else:
        evidence = max((s[2] for s in segments), default=0.0) - chance if segments else 0.0
    return 1 / (1 + math.exp(-max(-700.0, min(700.0, evidence + model.prior)))), significant


def learn(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    training_documents: int = TRAINING_DOCUMENTS,
) -> ToxicityModel:
    """Weights from the texts of ``documents`` that ``labels`` marks with 0 or 1.

    The driver receives only weights with enough support, at most a few per training text.
    """
    chosen = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.max(label_col).cast("int").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(training_documents)
    )
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    training = texts.join(F.broadcast(chosen), "id").select("toxic", "text")

    def places(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                seen = set()
                for toxic, text in zip(part.column("toxic").to_pylist(), texts_of(part, "text"), strict=True):
                    words = [_EDGES.sub("", w.lower()) for w in text.split()]
                    seen.update(
                        (toxic, w, f"{a} {b}")
                        for a, w, b in zip(["", *words], words, [*words[1:], ""], strict=False)
                        if w
                    )
                toxic, word, place = zip(*seen, strict=True) if seen else ((), (), ())
                yield pa.RecordBatch.from_pydict(
                    {"toxic": pa.array(toxic, pa.int32()), "word": pa.array(word, pa.string()), "place": pa.array(place, pa.string())}
                )

    words = (
        training.mapInArrow(places, "toxic int, word string, place string")
        .groupBy("word", F.xxhash64("word", "place").alias("place"))
        .agg(F.max("toxic").alias("toxic"), F.min("toxic").alias("clean"))
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("clean")).alias("clean"))
        .checkpoint()
    )
    totals = words.agg(F.sum("toxic"), F.sum("clean")).first()
    share = chosen.agg(F.avg("toxic")).first()[0]
    if not share or share == 1 or not totals[0] or not totals[1]:
        return ToxicityModel()
    n_toxic, n_clean = totals

    pseudo = (F.col("toxic") + F.col("clean")) * (PRIOR_WORDS / (n_toxic + n_clean))
    toxic, clean = F.col("toxic") + pseudo, F.col("clean") + pseudo
    weight = F.log(toxic / (n_toxic + PRIOR_WORDS)) - F.log(clean / (n_clean + PRIOR_WORDS))
    beginnings = [F.when(F.length("word") > n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in BEGINNINGS]
    features = (
        words.select(F.explode(F.array_compact(F.array("word", *beginnings))).alias("name"), "toxic", "clean")
        .groupBy("name")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .withColumns({"weight": weight, "support": weight / F.sqrt(1 / toxic + 1 / clean)})
    )
    found = {r["name"]: r for r in features.where((F.col("support") >= SUPPORT) & (F.col("weight") >= LEAST_WEIGHT)).collect()}
    weights = {name: r["weight"] for name, r in found.items()}
    # Well-known ordinary words that merely begin like a toxic family keep the ordinary weight.
    families = [name for name in found if name.endswith("*")]
    if families:
        alike = words.where(
            F.greatest(*(F.coalesce(b.isin(families), F.lit(False)) for b in beginnings)) & (F.col("clean") >= 5)
        )
        weights = {r["word"]: 0.0 for r in alike.select("word").collect()} | weights
    covered = [r for name, r in found.items() if not any(name[:n] + "*" in found for n in BEGINNINGS if n < len(name.rstrip("*")))]
    rate = lambda kind, n: min(0.5, sum(r[kind] for r in covered) / n)
    ordinary = math.log1p(-rate("toxic", n_toxic)) - math.log1p(-rate("clean", n_clean))
    return ToxicityModel(weights, min(ordinary, -1e-4), math.log(share / (1 - share)))


def score(
    documents: DataFrame, model: ToxicityModel, text_col: str = "text", output: str = "toxicity"
) -> DataFrame:
    """``documents`` with a last column ``output``: ``score`` and ``passages``.

    ``score`` is the probability of being toxic.  ``passages`` lists each significant
    passage with its offsets in code points and its score.
    """
    kind = "struct<score: double, passages: array<struct<start: int, end: int, score: double>>>"
    passage = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
    shape = pa.struct([("score", pa.float64()), ("passages", pa.list_(passage))])

    def make() -> Callable[[list[str]], pa.Array]:
        known = _Weights(model)

        def one(text: str) -> dict:
            weights = np.array([known[w] for w in text.split()], float)
            probability, segments = judge(model, weights)
            places = [m.span() for m in _WORD.finditer(text)] if segments else []
            passages = [{"start": places[s][0], "end": places[e - 1][1], "score": x} for s, e, x in segments]
            return {"score": probability, "passages": passages}

        return lambda texts: pa.array([one(t) for t in texts], shape)

    return annotate(documents, text_col, output, kind, make)

"""Score documents for toxicity with a weighted finite-state grammar over clauses.

Words are read as symbols: insult, threat, target, negation, report or other. Five
small transducers read them side by side, composed into one machine. For each insult or threat
it tells whether it is aimed at someone, negated, or only reported. A
document's score is a logistic function of the weights matched in each of these ways.

The vocabulary of insults has a general part in English, German, French and Spanish. Labelled
documents add words and beginnings of words that toxic texts use far more than others, and
weigh the ways of matching.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import product
from math import log, log1p

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.labelled import MAX_PER_CLASS, labelled_texts, sample_labels
from panelcast.llm.simhash import near_duplicate_groups

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)

INSULTS = (
    "idiot idiots moron morons stupid imbecile loser losers scum trash garbage pathetic worthless "
    "disgusting clown clowns bastard bitch asshole filth vermin retard retarded dumbass scumbag "
    "dumm dummkopf trottel depp arschloch abschaum versager vollidiot schwachkopf widerlich "
    "erbärmlich wertlos müll dreck mistkerl hurensohn schlampe wichser ekelhaft "
    "idiote imbécile crétin débile abruti connard connasse salaud salope ordure minable "
    "pathétique stupide dégoûtant racaille bouffon enfoiré "
    "idiota imbécil estúpido estúpida tonto tonta basura escoria patético perdedor asqueroso "
    "inútil cabrón gilipollas pendejo puta mierda payaso cretino"
).split()
THREATS = "kill hurt destroy beat murder strangle stab shoot burn töten tuer matar".split()
TARGETS = (
    "you your yourself u he she they him her them du dich dir ihr sie tu toi vous te ti usted"
).split()
NEGATIONS = "not no never isn't aren't don't nicht kein keine nie pas jamais nunca".split()
REPORTS = (
    "said says wrote writes quote quoted called claimed reported sagte schrieb dit dijo escribió"
).split()
FUNCTION_WORDS = (
    dict.fromkeys(THREATS, THREAT)
    | dict.fromkeys(TARGETS, TARGET)
    | dict.fromkeys(NEGATIONS, NEGATION)
    | dict.fromkeys(REPORTS, REPORT)
)
# Words after a negation that it still covers.
NEGATION_REACH = 3

WAYS = ("plain", "aimed", "negated", "reported", "threat")
# What a match of each way counts before labels are seen; the last is the constant.
PRIOR = np.array([3.0, 3.5, 1.0, 1.0, 2.0, -2.5])

_CLAUSE = re.compile(r"[^.!?;:\n]+")
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_SHORTEST, _LONGEST = 3, 8


# A transducer maps (state, symbol) to its next state; the state before a word qualifies it.
def _negation(state: int, symbol: int) -> int:
    return NEGATION_REACH if symbol == NEGATION else max(0, state - 1)


def _seen(wanted: int):
    return lambda state, symbol: int(state or symbol == wanted)


def _compose() -> dict[tuple[tuple, int], tuple[tuple, int | None]]:
    """(state, symbol) -> (next state, way of the match, if one is complete)."""
    machines = (_negation, _seen(REPORT), _seen(TARGET), _seen(THREAT))
    arcs = {}
    for state in product(range(NEGATION_REACH + 1), (0, 1), (0, 1), (0, 1)):
        for symbol in range(6):
            after = tuple(m(s, symbol) for m, s in zip(machines, state))
            negated, reported, target, threat = state
            # A threat is complete with its target: "kill you".
            threatened = symbol == TARGET and threat
            way = None
            if symbol == INSULT or threatened:
                if reported:
                    way = 3
                elif negated:
                    way = 2
                else:
                    way = 4 if threatened else 1 if target else 0
            if threatened:
                after = (*after[:3], 0)
            arcs[state, symbol] = after, way
    return arcs


GRAMMAR = _compose()
_START = (0, 0, 0, 0)


@dataclass(frozen=True)
class ToxicityModel:
    """Insults with their weights, where a trailing blank marks a whole word, and way weights."""

    insults: tuple[tuple[str, float], ...] = tuple((w + " ", 1.0) for w in INSULTS)
    weights: tuple[float, ...] = field(default=tuple(PRIOR))

    def score(self, ways: np.ndarray) -> np.ndarray:
        logits = ways @ np.array(self.weights[:-1]) + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


@lru_cache(maxsize=2)
def _finder(insults: tuple[tuple[str, float], ...]):
    """Finds the insults and threats of a text in one pass."""
    found = ahocorasick.Automaton()
    for entry in [*THREATS, *(i for i, _ in insults)]:
        found.add_word(entry.strip(), True)
    found.make_automaton()
    return found, dict(insults)


def match_ways(text: str | None, insults: tuple[tuple[str, float], ...]) -> list[float]:
    """Weight matched in each of ``WAYS`` over the clauses of a whole text, as a logarithm."""
    sums = [0.0] * len(WAYS)
    low = (text or "").lower()
    finder, weights = _finder(insults)
    ends = [end for end, _ in finder.iter(low)]
    at = 0
    for clause in _CLAUSE.finditer(low) if ends else ():
        while at < len(ends) and ends[at] < clause.start():
            at += 1
        if at == len(ends):
            break
        if ends[at] >= clause.end():
            continue
        state = _START
        for word in _WORD.findall(clause.group()):
            weight = weights.get(word + " ", 0.0)
            for size in range(_SHORTEST, min(len(word), _LONGEST) + 1):
                weight = max(weight, weights.get(word[:size], 0.0))
            symbol = INSULT if weight else FUNCTION_WORDS.get(word, OTHER)
            state, way = GRAMMAR[state, symbol]
            if way is not None:
                sums[way] += weight or 1.0
    return [log1p(s) for s in sums]


def learn_insults(texts: DataFrame) -> list[tuple[str, float]]:
    """Words and beginnings of words that mark the toxic ones of (doc_id, text, label).

    Each document counts once for an entry, and near copies of one label count as one
    document. An entry must be so much more common in toxic texts that chance would not show it
    among all entries. Their number is bounded by the words of the texts.
    """
    word = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,}"), F.lit(0))
    groups = near_duplicate_groups(texts).select("doc_id", "component_id").distinct()
    # The first text by code points stands for its copies, so that reruns agree.
    texts = (
        texts.join(groups, "doc_id")
        .groupBy("label", "component_id")
        .agg(F.min("text").alias("text"))
        .checkpoint()
    )
    entries = F.flatten(
        F.transform(
            F.array_distinct(word),
            lambda w: F.concat(
                F.array(F.concat(w, F.lit(" "))),
                F.transform(
                    F.sequence(F.lit(_SHORTEST), F.least(F.length(w), F.lit(_LONGEST))),
                    lambda n: F.substring(w, F.lit(1), n),
                ),
            ),
        )
    )
    classes = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    toxic, clean = classes.get(1, 0), classes.get(0, 0)
    if not toxic or not clean:
        return []
    share = toxic / (toxic + clean)
    counted = (
        texts.select("label", F.explode(F.array_distinct(entries)).alias("entry"))
        .groupBy("entry")
        .agg(F.sum("label").alias("bad"), F.count("*").alias("n"))
        .where("n >= 4")
        .checkpoint()
    )
    chance = log(counted.count() + 1)
    p = F.least(F.col("bad") / F.col("n"), F.lit(1 - 1e-9))
    surprise = F.col("n") * (p * F.log(p / share) + (1 - p) * F.log((1 - p) / (1 - share)))
    found = (
        counted.withColumn("surprise", surprise)
        .where((p > share) & (F.col("surprise") > chance))
        .where(F.col("bad") / toxic > 8 * (F.col("n") - F.col("bad")) / clean)
        .orderBy(F.desc("surprise"), F.desc(F.length("entry")), "entry")
        .collect()
    )
    kept: dict[str, float] = {}
    beginnings: set[str] = set()
    for row in found:
        own = {row["entry"][:n] for n in range(1, len(row["entry"]) + 1)}
        if row["entry"] not in beginnings and own.isdisjoint(kept):
            odds = (row["bad"] + 0.5) / toxic / ((row["n"] - row["bad"] + 0.5) / clean)
            kept[row["entry"]] = min(1.0, log(odds) / log(100))
            beginnings |= own
    return sorted(kept.items())


def _fit(ways: np.ndarray, labels: np.ndarray, share: float) -> np.ndarray:
    """Logistic weights near ``PRIOR``, for classes as common as ``share`` says."""
    x = np.c_[ways, np.ones(len(ways))]
    each = np.where(labels == 1, share / labels.mean(), (1 - share) / (1 - labels.mean()))
    w = PRIOR.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (each * (p - labels)) + (w - PRIOR)
        curve = (x * (each * p * (1 - p))[:, None]).T @ x + np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w -= step / max(1.0, np.abs(step).max())
    return w


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_per_class: int = MAX_PER_CLASS
) -> ToxicityModel:
    """A model from ``labels`` (doc_id, toxic) and the texts of up to ``max_per_class`` of each class.

    Null labels are passed over. Without labels of both classes, the general model is returned.
    """
    texts = labelled_texts(docs, sample_labels(labels, "toxic", max_per_class)).checkpoint()
    counts = labels.agg(F.avg("toxic")).first()
    insults = dict(ToxicityModel.insults) | dict(learn_insults(texts))
    entries = tuple(sorted(insults.items()))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ways = np.array([match_ways(t, entries) for t in batch["text"]]).reshape(-1, len(WAYS))
            yield pd.DataFrame(ways, columns=list(WAYS)).assign(label=batch["label"].to_numpy())

    rows = texts.mapInPandas(run, ", ".join(f"{w} double" for w in WAYS) + ", label int").toPandas()
    if rows["label"].nunique() < 2:
        return ToxicityModel()
    rows = rows.sort_values(list(rows.columns))
    weights = _fit(rows[list(WAYS)].to_numpy(), rows["label"].to_numpy(), float(counts[0]))
    return ToxicityModel(entries, tuple(float(w) for w in weights))


def score_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """Add each text's score, 0 to 1. Null and empty texts match nothing and score lowest.

    Every row is scored by itself, so repeated rows agree. A column called ``name`` is replaced.
    """

    def of(texts: pd.Series) -> pd.Series:
        ways = np.array([match_ways(t, model.insults) for t in texts]).reshape(-1, len(WAYS))
        return pd.Series(model.score(ways))

    return docs.withColumn(name, F.pandas_udf(of, "double")("text"))

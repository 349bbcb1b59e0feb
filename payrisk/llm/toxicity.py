"""Toxicity scores from a weighted finite-state grammar over clauses."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.common import materialized

# Function words of the grammar, in English, German, French and Spanish.
TARGETS = "you your yours u they them he she du dich dir dein ihr euch sie er tu toi te vous ton votre il elle tú ti usted ustedes él ella".split()
NEGATIONS = "not no never nobody none isn aren don won didn cannot nicht kein keine keiner nie niemals ne pas jamais aucun nunca jamás ningún tampoco".split()
REPORTS = "said says wrote writes claimed called quoted reported sagte sagt schrieb behauptete dit disait écrit affirmé dijo dice escribió llamó".split()
INTENTS = "will ll shall am gonna going wanna should werde werden soll sollte vais va doit voy vas debería".split()
HARMS = (
    "kill kills killing hurt hurts hurting murder murdering stab stabbing shoot shooting destroy destroying "
    "töten umbringen schlagen verletzen tuer frapper blesser matar golpear herir"
).split()

TOKEN = re.compile(r"[^\W\d_]+|[,:]")
CLAUSE = re.compile(r"[.!?;\n]+")
STEM_LETTERS = (3, 8)


@dataclass(frozen=True)
class Transducer:
    """Rewrites symbols that follow an opening one.

    After ``opens``, for ``reach`` more symbols (0: to the clause's end), the
    keys of ``rewrites`` become their values; any of ``stops`` ends that.
    The state is the number of symbols left, -1 for all.
    """

    opens: str
    reach: int
    rewrites: dict[str, str]
    stops: str = ""

    def step(self, state: int, symbol: str) -> tuple[int, str]:
        if symbol in self.opens:
            return self.reach or -1, symbol
        if not state or symbol in self.stops:
            return 0, symbol
        return max(state - 1, -1 if state < 0 else 0), self.rewrites.get(symbol, symbol)


class Cascade:
    """Composition of transducers, each reading what the one before writes. Its arcs are found once and kept."""

    def __init__(self, *parts: Transducer):
        self.parts, self.start, self.arcs = parts, (0,) * len(parts), {}

    def read(self, symbols: list[str]) -> list[str]:
        state, out = self.start, []
        for symbol in symbols:
            arc = self.arcs.get((state, symbol))
            if arc is None:
                after, written = [], symbol
                for part, at in zip(self.parts, state):
                    at, written = part.step(at, written)
                    after.append(at)
                arc = self.arcs[state, symbol] = tuple(after), written
            state, written = arc
            out.append(written)
        return out


# A clause is read as one symbol a word: I insult, H harm, T target, N negation, R report, W intent; commas and colons stand for themselves.
# The grammar writes A for an insult with a target, X for a threat, Q for a reported and small letters for a negated one.
NEGATION = Transducer("N", 3, {"I": "i", "H": "h"}, ",:")
INTENT = Transducer("W", 4, {"H": "V", "h": "v"}, ",:")
THREAT = Transducer("V", 4, {"T": "X"}, ",:")
NO_THREAT = Transducer("v", 4, {"T": "x"}, ",:")
TARGET = Transducer("T", 5, {"I": "A"}, ":")
ADDRESSED = Transducer("I", 3, {"T": "A"}, ",:")
REPORT = Transducer("R", 0, {c: "Q" for c in "IAX"})
GRAMMAR = Cascade(NEGATION, INTENT, THREAT, NO_THREAT, TARGET, ADDRESSED, REPORT)
KINDS = ("threat", "aimed", "plain", "reported", "negated")
#: Index of the kind that each symbol written by the grammar stands for.
KIND_OF = {"X": 0, "A": 1, "I": 2, "Q": 3, "i": 4, "x": 4}
#: Weights of the kinds before any label is seen.
PRIOR = np.array([4.0, 4.0, 3.0, 2.0, 1.5])


@dataclass
class Grammar:
    """Insulting words and stems with their strength, and the weight of each kind of clause."""

    words: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=lambda: PRIOR.copy())
    bias: float = -3.0
    _seen: dict[str, float] = field(default_factory=dict, repr=False)

    def strength(self, word: str) -> float:
        """How insulting a word is: its own entry or that of its longest stem, else 0."""
        found = self._seen.get(word)
        if found is None:
            found = self.words.get(word, 0.0)
            for n in range(min(len(word), STEM_LETTERS[1]), STEM_LETTERS[0] - 1, -1):
                if found:
                    break
                found = self.stems.get(word[:n], 0.0)
            if len(self._seen) > 500_000:
                self._seen.clear()
            self._seen[word] = found
        return found

    def clauses(self, text: str | None) -> np.ndarray:
        """Summed strength of a text's matched clauses, by kind."""
        total = np.zeros(len(KINDS))
        text = (text or "").lower()
        words = set(TOKEN.findall(text))
        marked = {w: s for w in words if (s := self.strength(w))}
        if not marked and words.isdisjoint(HARMS):
            return total
        for clause in CLAUSE.split(text):
            tokens = TOKEN.findall(clause)
            symbols = ["I" if t in marked else SYMBOLS.get(t, "-") for t in tokens]
            if "I" in symbols or "H" in symbols:
                for token, written in zip(tokens, GRAMMAR.read(symbols)):
                    if (kind := KIND_OF.get(written)) is not None:
                        total[kind] += marked.get(token, 1.0)
        return total

    def score(self, clauses: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.bias + np.log1p(clauses) @ self.weights, -40, 40)))


SYMBOLS = {w: s for s, words in (("H", HARMS), ("W", INTENTS), ("R", REPORTS), ("N", NEGATIONS), ("T", TARGETS)) for w in words} | {",": ",", ":": ":"}


def _entries(sample: DataFrame, least: int, purity: float) -> tuple[dict, dict]:
    """Words and stems that occur nearly only in texts labelled toxic."""
    low, high = STEM_LETTERS
    words = (
        sample.select("toxic", F.explode(F.array_distinct(F.expr(r"regexp_extract_all(lower(text), '\\p{L}+', 0)"))).alias("word"))
        .groupBy("word").agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("all"))
    )
    parts = F.transform(F.sequence(F.lit(low), F.least(F.length("word"), F.lit(high))), lambda n: F.substring("word", F.lit(1), n))
    forms = words.select(
        "bad", "all",
        F.explode(F.concat(F.array(F.struct(F.lit(True).alias("whole"), F.col("word").alias("form"))),
                           F.when(F.length("word") >= low, F.transform(parts, lambda p: F.struct(F.lit(False).alias("whole"), p.alias("form"))))
                           .otherwise(F.array()))).alias("f"),
    )
    strong = (
        forms.groupBy("f").agg(F.sum("bad").alias("bad"), F.sum("all").alias("all"), F.count(F.lit(1)).alias("forms"))
        .where((F.col("bad") >= least) & (F.col("bad") >= purity * F.col("all")) & (F.col("f.whole") | (F.col("forms") > 2)))
        .collect()
    )
    rated = {(r["f"]["whole"], r["f"]["form"]): r["bad"] / (r["all"] + 1) for r in strong}
    return {w: s for (whole, w), s in rated.items() if whole}, {w: s for (whole, w), s in rated.items() if not whole}


def _fit(clauses: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic weights of the kinds, pulled towards the grammar's prior ones."""
    x = np.column_stack([np.log1p(clauses), np.ones(len(toxic))])
    prior = np.append(PRIOR, -3.0)
    w, pull = prior.copy(), np.append(np.full(len(PRIOR), 1.0), 0.01)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(pull), x.T @ (toxic - p) - pull * (w - prior))
        w += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return np.maximum(w[:-1], 0), float(w[-1])


def learn_grammar(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, least: int = 5, purity: float = 0.99
) -> Grammar:
    """Fill the grammar from labelled texts.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null rows don't count).
    At most about ``max_labelled`` labelled rows are learned from, picked by a
    hash of their id; this bounds the entries and the work on the driver. A word, or a stem
    with at least three endings, becomes an entry when ``least`` or more toxic
    texts hold it and these are a share of at least ``purity`` of all that do.
    Without any labels, the prior weights stay and only threats can match.
    """
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = max_labelled / max(known.count(), 1)
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(min(share, 1) * 1_000_000))
    sample = materialized(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "toxic", "text"))
    grammar = Grammar(*_entries(sample, least, purity))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "found": [grammar.clauses(t).tolist() for t in batch["text"]]})

    rows = sample.select("toxic", "text").mapInPandas(read, "toxic int, found array<double>").collect()
    if len({r["toxic"] for r in rows}) == 2:
        grammar.weights, grammar.bias = _fit(np.array([r["found"] for r in rows]), np.array([r["toxic"] for r in rows], float))
    grammar._seen.clear()
    return grammar


def toxicity(grammar: Grammar):
    """A column function from text to a struct: ``score`` from 0 to 1, and the summed clause strength of each kind.

    Null and empty texts match nothing and get the lowest score.
    """

    @F.pandas_udf(", ".join(["score double", *(f"{k} double" for k in KINDS)]))
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            found = np.array([grammar.clauses(t) for t in batch]).reshape(-1, len(KINDS))
            yield pd.DataFrame({"score": grammar.score(found), **dict(zip(KINDS, found.T))})

    return of

"""Language identification by the nearest of several centroids a language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.common import materialized, sized_join

#: Slots that character n-grams are hashed to.
SLOTS = 1 << 13
LETTER = regex.compile(r"\p{L}")
#: Characters counted at once, which bounds memory for long texts.
CHUNK = 1 << 20
UNDETERMINED = "und"


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Slots and counts of a text's n-grams of one to three characters.

    Letters count in lower case; what isn't a letter in ASCII counts as a space.
    """
    total = np.zeros(SLOTS, np.int64)
    for at in range(0, len(text), CHUNK):
        code = np.frombuffer(text[max(at - 2, 0) : at + CHUNK].lower().encode("utf-32-le", "replace"), np.uint32)
        code = np.where((code < 128) & ((code < 97) | (code > 122)), np.uint32(32), code)
        code = code[np.append(True, (code[1:] != 32) | (code[:-1] != 32))]
        one = code * np.uint32(2654435761)
        two = (one[:-1] ^ code[1:]) * np.uint32(2246822519)
        three = (two[:-1] ^ code[2:]) * np.uint32(3266489917)
        for grams in (one, two, three):
            total += np.bincount(grams >> np.uint32(32 - 13), minlength=SLOTS)
    slots = np.flatnonzero(total)
    return slots, total[slots]


@dataclass
class Centroids:
    """Unit TF-IDF centroids, the language of each, and how near its own texts lie."""

    languages: list[str]
    vectors: np.ndarray
    nearest: np.ndarray
    idf: np.ndarray
    sharpness: float = 25.0

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, confidence from 0 to 1, and whether the text lies too far from that language's centroids."""
        if not text or not self.languages or not LETTER.search(text):
            return UNDETERMINED, 0.0, True
        slots, counts = ngram_counts(text)
        value = np.log1p(counts) * self.idf[slots]
        cosines = self.vectors[:, slots] @ value / max(np.linalg.norm(value), 1e-12)
        best = int(np.argmax(cosines))
        of_language: dict[str, float] = {}
        for name, cosine in zip(self.languages, cosines):
            of_language[name] = max(of_language.get(name, -1.0), float(cosine))
        shares = np.exp(self.sharpness * (np.array(list(of_language.values())) - cosines[best]))
        return self.languages[best], float(1 / shares.sum()), bool(cosines[best] < self.nearest[best])


def _cluster(x: np.ndarray, count: int, seed: int) -> np.ndarray:
    """Spherical k-means: unit centroids of unit rows, the first ones far apart."""
    rng = np.random.default_rng(seed)
    centres = x[[rng.integers(len(x))]]
    while len(centres) < min(count, len(x)):
        centres = np.vstack([centres, x[np.argmin((x @ centres.T).max(axis=1))]])
    for _ in range(15):
        of = np.argmax(x @ centres.T, axis=1)
        sums = np.array([x[of == k].sum(axis=0) if (of == k).any() else centres[k] for k in range(len(centres))])
        new = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
        if np.allclose(new, centres, atol=1e-5):
            break
        centres = new
    return centres


def learn_centroids(
    docs: DataFrame, per_language: int = 1_000, centroids: int = 3, reject_share: float = 0.005, seed: int = 11
) -> Centroids:
    """Learn centroids from ``text`` and ``lang``.

    About ``per_language`` distinct texts of each language are learned from,
    picked by a hash of the text; this bounds each language's clustering task,
    however many copies a text has. Rows whose language is null or whose text is
    null or has no letter are not used.
    ``reject_share`` of a language's own texts lie beyond its rejection distance.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text", F.xxhash64("text").alias("row"))
    totals = usable.groupBy("lang").agg((F.lit(float(per_language)) / F.approx_count_distinct("row")).alias("share"))
    place = F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(1 << 40))
    picked = (
        sized_join(usable, materialized(totals), "lang", "inner").where(place < F.col("share") * float(1 << 40))
        .groupBy("lang", "row").agg(F.first("text").alias("text"))
    )

    @F.pandas_udf("slots array<int>, counts array<long>")
    def count(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([ngram_counts(t) for t in texts], columns=["slots", "counts"])

    sample = materialized(picked.select("lang", "row", count("text").alias("n")))
    texts = sample.count()
    idf = np.full(SLOTS, np.log(1 + texts) + 1, np.float64)
    for slot, n in sample.select(F.explode("n.slots").alias("slot")).groupBy("slot").count().collect():
        idf[slot] = np.log((1 + texts) / (1 + n)) + 1

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("row", kind="stable")
        x = np.zeros((len(rows), SLOTS), np.float32)
        for at, (slots, counts) in enumerate(zip(rows["slots"], rows["counts"])):
            x[at, slots] = np.log1p(counts) * idf[slots]
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        centres = _cluster(x, centroids, seed)
        cosines = x @ centres.T
        of = cosines.argmax(axis=1)
        near = [float(np.quantile(c, reject_share)) if len(c := cosines[of == k, k]) else 1.0 for k in range(len(centres))]
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "nearest": near, "vector": list(centres.astype(np.float32))})

    learned = (
        sample.select("lang", "row", "n.slots", "n.counts").groupBy("lang")
        .applyInPandas(fit, "lang string, nearest double, vector array<float>").orderBy("lang", "nearest").collect()
    )
    return Centroids(
        [r["lang"] for r in learned], np.array([r["vector"] for r in learned], np.float32).reshape(-1, SLOTS),
        np.array([r["nearest"] for r in learned]), idf,
    )


def language(model: Centroids):
    """A column function from text to a struct ``lang``, ``score`` and ``rejected``.

    A text that is null or has no letter is ``und`` with score 0.
    """

    @F.pandas_udf("lang string, score double, rejected boolean")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([model.predict(t) for t in batch], columns=["lang", "score", "rejected"])

    return of

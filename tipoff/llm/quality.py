"""Text quality without labels: heuristic votes, a label model and a hashed linear scorer."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tipoff.llm.ngrams import BUCKETS, presence, scaled
from tipoff.llm.texts import map_texts

BAD, ABSTAIN, GOOD = 0, 1, 2

# Each labeller measures a share between 0 and 1: up to the first bound it votes
# for good text, from the second on for bad text, and between them it abstains.
LABELLERS = {
    "symbols": (0.06, 0.12),
    "repeats": (0.02, 0.10),
    "capitals": (0.10, 0.30),
    "digits": (0.05, 0.20),
    "marked_words": (0.02, 0.10),
    "stale_pairs": (0.40, 0.70),
}


def repeat_share(words: list[str]) -> float:
    """Share of words that repeat the word before."""
    return sum(map(str.__eq__, words, words[1:])) / max(1, len(words))


def measure(text: str) -> list[float]:
    """Shares, in the order of ``LABELLERS``: symbols among visible characters, words that repeat the word
    before, capitals among letters, digits among visible characters, words with two symbols in a row or none
    but symbols, and pairs of neighbouring words that have stood in the text before."""
    words = text.split()
    n_words, visible = max(1, len(words)), max(1, sum(map(len, words)))
    plain = "".join(c if c.isalnum() else " " for c in text)
    kept = plain.split()
    letters = "".join(kept)
    n_digits = sum(map(letters.count, "0123456789"))
    bare = sum(not w[-2:].isalnum() and not w[-2:-1].isalnum() for w in words)
    return [
        (visible - len(letters)) / visible,
        repeat_share(words),
        sum(map(str.isupper, letters)) / max(1, len(letters) - n_digits),
        n_digits / visible,
        bare / n_words,
        1 - len(set(zip(words, words[1:]))) / max(1, len(words) - 1) if len(words) > 1 else 0.0,
    ]


def vote(texts: list[str | None]) -> np.ndarray:
    """One vote for each text and labeller; all abstain on a text without words."""
    shares = np.array([measure(t or "") for t in texts]).reshape(len(texts), len(LABELLERS))
    low, high = np.array(list(LABELLERS.values())).T
    votes = np.where(shares <= low, GOOD, np.where(shares >= high, BAD, ABSTAIN))
    votes[[not (t or "").strip() for t in texts]] = ABSTAIN
    return votes


def fit_label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 8) -> np.ndarray:
    """Probability of good text for each pattern of votes, by expectation-maximisation.

    Labellers are taken as independent given the true class.  The steps in turn
    estimate how each labeller votes on either class, and the class of each
    pattern from that; few rounds keep it near where it begins.  At first, text is bad if any labeller objects: each knows
    one kind of fault, so the approval of the others says little.
    """
    good = np.where((patterns == BAD).any(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        belief = np.stack([1 - good, good]) * counts
        total = belief.sum(axis=1)
        log_odds = np.log(total + 1) @ [-1, 1] * np.ones(len(patterns))
        for votes in patterns.T:
            rates = np.stack([(belief * (votes == v)).sum(axis=1) + 1 for v in (BAD, ABSTAIN, GOOD)], axis=1)
            rates /= rates.sum(axis=1, keepdims=True)
            log_odds += np.log(rates[1, votes] / rates[0, votes])
        good = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return good


@dataclass(frozen=True)
class QualityScorer:
    """Logistic regression over the hashed n-grams that a text contains and the share of words that repeat the one before."""

    weights: np.ndarray
    bias: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        repeats = np.array([[repeat_share((t or "").split())] for t in texts], dtype=np.float32).reshape(-1, 1)
        parts = [scaled(found) @ self.weights[:-1] for found in presence([t or "" for t in texts])]
        odds = np.concatenate(parts).astype(np.float64) + repeats @ self.weights[-1:] + self.bias if parts else np.zeros(0)
        values = 1 / (1 + np.exp(-odds))
        return np.where([bool((t or "").strip()) for t in texts], values, 0.0)


def fit_scorer(found: np.ndarray, repeats: np.ndarray, good: np.ndarray, passes: int = 15, batch: int = 64) -> QualityScorer:
    """Fit the scorer to probabilities by gradient steps scaled for each weight (AdaGrad)."""
    others, rng = np.stack([repeats, np.ones(len(found))], axis=1).astype(np.float32), np.random.default_rng(0)
    weights, seen = np.zeros(BUCKETS + 2, dtype=np.float32), np.full(BUCKETS + 2, 1e-6, dtype=np.float32)
    for _ in range(passes):
        order = rng.permutation(len(found))
        for first in range(0, len(order), batch):
            rows = order[first:first + batch]
            features = np.hstack([scaled(found[rows]), others[rows]])
            error = 1 / (1 + np.exp(-features @ weights)) - good[rows]
            slope = error @ features / len(rows) + 1e-5 * weights
            seen += slope ** 2
            weights -= 0.1 * slope / np.sqrt(seen)
    return QualityScorer(weights[:-1], float(weights[-1]))


def fit_quality(docs: DataFrame, sample: int = 3000, key: str = "doc_id", text: str = "text") -> QualityScorer | None:
    """Learn what good text is from ``docs`` alone.

    The votes of all rows are counted by pattern, of which there are at most
    3 ** labellers, and the label model is fitted to these counts.  The scorer
    learns from the ``sample`` rows with the lowest key hashes.  Without rows
    there is no scorer.
    """
    votes = map_texts(docs.select(text), text, lambda: (lambda texts: [vote(texts).tolist()]), [T.StructField("votes", T.ArrayType(T.LongType()))])
    counted = votes.groupBy("votes").count().collect()
    if not counted:
        return None
    patterns = np.array([r.votes for r in counted])
    good = dict(zip(map(tuple, patterns.tolist()), fit_label_model(patterns, np.array([r["count"] for r in counted]))))

    picked = docs.select(F.col(key).alias("id")).orderBy(F.xxhash64("id"), "id").limit(sample).distinct()
    rows = docs.join(F.broadcast(picked), F.col(key) == F.col("id"), "left_semi").select(F.col(text).alias("text"))

    def describe(texts: list) -> list:
        repeats = [repeat_share((t or "").split()) for t in texts]
        return [vote(texts).tolist(), repeats, [np.packbits(row).tobytes() for part in presence([t or "" for t in texts]) for row in part]]

    learnt = sorted(tuple(r) for r in map_texts(rows, "text", lambda: describe, [
        T.StructField("votes", T.ArrayType(T.LongType())), T.StructField("repeats", T.DoubleType()), T.StructField("found", T.BinaryType())]).collect())
    if not learnt:
        return None
    found = np.stack([np.unpackbits(np.frombuffer(bits, dtype=np.uint8), count=BUCKETS) for _, _, bits in learnt])
    return fit_scorer(found, np.array([r for _, r, _ in learnt]), np.array([good[tuple(v)] for v, _, _ in learnt], dtype=np.float32))


def score_quality(docs: DataFrame, scorer: QualityScorer | None, threshold: float = 0.5, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``quality`` (0 to 1) and ``keep``; other columns pass through.

    Texts without words (null, empty or blank) have quality 0, and so has every
    text if there is no scorer.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scorer or QualityScorer(np.zeros(BUCKETS + 1, dtype=np.float32), -100.0))
    scored = map_texts(docs, text, lambda: (lambda texts: [shared.value.score(texts)]), [T.StructField("quality", T.DoubleType())])
    return scored.withColumn("keep", F.col("quality") >= threshold)

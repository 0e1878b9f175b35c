"""Language identification with string kernels and ridge regression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tipoff.llm.ngrams import BUCKETS, ROWS, presence, scaled
from tipoff.llm.texts import map_texts

UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Scores are (presence @ weights) / sqrt(n-grams present), one column for each language."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        names, scores = [], []
        for found in presence([t or "" for t in texts]):
            found = found.astype(np.float32)
            values = found @ self.weights / np.sqrt(found.sum(axis=1, keepdims=True))
            names += [self.languages[i] for i in values.argmax(axis=1)]
            scores.append(np.clip(values.max(axis=1), 0, 1).astype(np.float64))
        scores = np.concatenate(scores) if scores else np.zeros(0)
        known = np.array([t is not None and any(map(str.isalpha, t)) for t in texts], dtype=bool)
        return [n if k else UNKNOWN for n, k in zip(names, known)], np.where(known, scores, 0.0)


def fit_kernel_ridge(found: np.ndarray, labels: list[str], landmarks: int, penalty: float) -> LanguageModel:
    """One-versus-rest ridge regression on the blended-spectrum kernel.

    The kernel of two texts is the number of n-grams that both contain over the
    geometric mean of their numbers of n-grams.  Every text is described by its
    kernel values with ``landmarks`` training texts (Nyström's method).  Since
    the kernel is linear in the presence vectors, landmarks and regression
    fold into one weight per n-gram and language.
    """
    languages = sorted(set(labels))
    chosen = scaled(found[np.linspace(0, len(found) - 1, min(landmarks, len(found))).astype(int)])
    values, vectors = np.linalg.eigh(chosen @ chosen.T)
    use = values > 1e-6 * values.max()
    projection = vectors[:, use] / np.sqrt(values[use])
    features = np.vstack([scaled(found[i:i + ROWS]) @ chosen.T for i in range(0, len(found), ROWS)]) @ projection
    targets = np.array([[label == x for x in languages] for label in labels], dtype=float)
    solved = np.linalg.solve(features.T @ features + penalty * np.eye(features.shape[1]), features.T @ targets)
    return LanguageModel(languages, (chosen.T @ (projection @ solved)).astype(np.float32))


def fit_languages(
    docs: DataFrame, per_language: int = 400, landmarks: int = 300, penalty: float = 0.1, key: str = "doc_id", text: str = "text", label: str = "lang",
) -> LanguageModel | None:
    """Learn from at most ``per_language`` labelled rows of each language, picked by a hash of their key.

    Rows whose text or label is null teach nothing; without any other row there
    is no model.  Only the n-gram presence bits of the picked rows reach the
    driver.
    """
    order = Window.partitionBy(label).orderBy(F.xxhash64(key), key)
    labelled = docs.where(F.col(text).isNotNull() & F.col(label).isNotNull())
    picked = labelled.select(key, label).withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
    picked = picked.select(F.col(key).alias("id"), "place").distinct()
    rows = labelled.join(F.broadcast(picked), F.col(key) == F.col("id"), "left_semi").select(F.col(label).alias("label"), F.col(text).alias("text"))

    def packed(texts: list) -> list:
        return [[np.packbits(row).tobytes() for part in presence(texts) for row in part]]

    learnt = sorted(tuple(r) for r in map_texts(rows, "text", lambda: packed, [T.StructField("found", T.BinaryType())]).collect())
    if not learnt:
        return None
    found = np.stack([np.unpackbits(np.frombuffer(bits, dtype=np.uint8), count=BUCKETS) for _, bits in learnt])
    return fit_kernel_ridge(found, [name for name, _ in learnt], landmarks, penalty)


def any_language() -> LanguageModel:
    """For want of labelled texts: every text with letters is in ``mul``."""
    return LanguageModel(["mul"], np.zeros((BUCKETS, 1), dtype=np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``lang_pred`` and ``score`` (0 to 1); other columns pass through.

    The language is ``und`` with score 0 if the text is null or has no letter,
    or if there is no model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model or LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1), dtype=np.float32)))
    return map_texts(docs, text, lambda: (lambda texts: list(shared.value.predict(texts))), [
        T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])


def is_held_out(key: str = "doc_id") -> Column:
    """A fixed quarter of the keys, set aside for measuring accuracy."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))

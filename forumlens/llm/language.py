"""Language identification with averaged subword embeddings and a linear softmax.

A text is the average of the embeddings of its hashed character n-grams; a linear layer with
softmax turns it into language probabilities. The model is small and trained in NumPy by
stochastic gradient descent on a bounded sample of labelled documents. Embedding and linear
layer are multiplied out after training, so a prediction is one table lookup per n-gram.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.session import table_path

#: Labelled documents to train on, at most about; shared equally by the languages.
SAMPLE = 4000
TABLE_BITS = 16
DIMENSIONS = 16
ORDERS = (1, 2, 3, 4)
EPOCHS = 4
RATE = 4.0
#: Part of calibration texts that rejection may cost.
LOST = 0.001
UNKNOWN = "und"


def subwords(text: str) -> np.ndarray:
    """Hashed character n-grams of a text, case-folded, with each run of non-letters as one blank."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = (points > 0x7F) | ((points >= 97) & (points <= 122))
    points = np.where(letter, points, 32)
    keep = np.ones(len(points), dtype=bool)
    keep[1:] = letter[1:] | letter[:-1]
    points = np.concatenate(([32], points[keep], [32])).astype(np.uint32)
    found, key = [], np.zeros(len(points), dtype=np.uint32)
    for order in range(1, max(ORDERS) + 1):
        if len(points) < order:
            break
        key = (key[: len(points) - order + 1] + points[order - 1 :] + np.uint32(order)) * np.uint32(0x9E3779B1)
        key ^= key >> np.uint32(15)
        if order in ORDERS:
            found.append(key >> np.uint32(32 - TABLE_BITS))
    return np.concatenate(found)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """Languages, per-subword scores (table of ``2 ** TABLE_BITS`` rows), bias, temperature, threshold."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def logits(self, text: str) -> np.ndarray:
        counts = np.bincount(subwords(text), minlength=len(self.scores))
        return counts @ self.scores / counts.sum() + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """Best language and its calibrated probability; unknown and 0 without a letter."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        chances = _softmax(self.logits(text) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(texts: list[str], labels: list[str], seed: int = 0) -> LanguageModel:
    """Fit a model; every fifth text is kept aside to calibrate probabilities and threshold.

    Each text is learned whole and in one random piece, so that short texts are known as well.
    The threshold keeps all but :data:`LOST` of the texts kept aside, whole or in pieces. Fewer
    than 50 texts are all learned, so nothing can be said about new ones and none is rejected.
    """
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    if not languages:
        return LanguageModel([], np.zeros((1 << TABLE_BITS, 0), np.float32), np.zeros(0))
    target = np.array([languages.index(x) for x in labels])
    order = rng.permutation(len(texts))
    aside, learn = order[::5] if len(order) >= 50 else order, order if len(order) < 50 else np.delete(order, np.s_[::5])

    def piece(text: str) -> str:
        size = int(rng.integers(20, 200))
        start = int(rng.integers(0, max(1, len(text) - size)))
        return text[start : start + size]

    examples = []
    for i in learn:
        for text in (texts[i], piece(texts[i])):
            ids, counts = np.unique(subwords(text), return_counts=True)
            examples.append((ids, (counts / counts.sum()).astype(np.float32), target[i]))
    embedding = rng.uniform(-1, 1, (1 << TABLE_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    weights = np.zeros((DIMENSIONS, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    steps, done = EPOCHS * len(examples), 0
    for _ in range(EPOCHS):
        for k in rng.permutation(len(examples)):
            ids, share, label = examples[k]
            rate = RATE * (1 - done / steps)
            done += 1
            hidden = share @ embedding[ids]
            error = _softmax(hidden @ weights + bias)
            error[label] -= 1
            back = weights @ error
            weights -= rate * np.outer(hidden, error)
            bias -= 0.01 * rate * error
            embedding[ids] -= (rate * share)[:, None] * back
    model = LanguageModel(languages, embedding @ weights, bias)
    held = [i for i in aside if has_letter(texts[i])]
    if held:
        logits = np.array([model.logits(piece(texts[i])) for i in held])
        truth = target[held]
        losses = {t: -np.log(_softmax(logits / t)[np.arange(len(held)), truth] + 1e-9).mean() for t in np.geomspace(0.1, 10, 41)}
        model.temperature = float(min(losses, key=losses.get))
        if len(order) >= 50:
            whole = np.array([model.logits(texts[i]) for i in held])
            model.threshold = min(float(np.quantile(_softmax(x / model.temperature).max(axis=1), LOST)) for x in (whole, logits))
    return model


def fit_languages(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Train on a sample of the rows with a ``lang`` and a text, chosen by a hash of ``doc_id``."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(sample).collect()}
    if not counts:
        return train([], [])
    each = max(1, sample // len(counts))
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, each / n))])
    place = F.pmod(F.xxhash64(F.lit("language sample"), "doc_id"), F.lit(1 << 30)) / (1 << 30)
    rows = labelled.where(place < F.coalesce(F.try_element_at(share, F.col("lang")), F.lit(0.0))).collect()
    rows.sort(key=lambda r: (r["doc_id"] is None, r["doc_id"], r["text"]))
    return train([r["text"] for r in rows], [r["lang"] for r in rows])


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to every document; only the text is read.

    Null texts and texts without a letter are unknown, with score 0, and rejected. Other texts
    always get a language, and are rejected if its probability is below the model's threshold.
    """
    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    known = docs.drop("lang_pred", "score", "rejected").withColumn("_language", predict("text"))
    return known.select(
        "*", "_language.*", ((F.col("_language.lang_pred") == UNKNOWN) | (F.col("_language.score") < model.threshold)).alias("rejected")
    ).drop("_language")


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by a checksum of the id, that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, by a model that never saw the held-out quarter."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    return with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected"
    )

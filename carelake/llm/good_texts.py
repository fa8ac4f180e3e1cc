"""Score text quality from trusted good texts and unlabelled ones, without any known bad text.

Unlabelled texts are a blend of good and bad ones. With the share of good texts, the class prior, the
risk on bad texts follows from the risk on unlabelled and on good ones. That difference can turn
negative when a model overfits; training then steps back instead of on, which keeps it non-negative.
The model is a small network over a text's rule statistics. The class prior is the share of good
labels; labels of bad texts serve for nothing else.

Defined cases: a NULL or empty text is scored by its statistics, all 0. Without any good label every
score is 0.5. Repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.tables import sample
from carelake.llm.text_arrays import slices
from carelake.llm.text_rules import rule_counts, rule_shares

GOOD_TEXTS = 4_000
UNLABELLED_TEXTS = 8_000
HIDDEN = 24
STEPS = 1_500
RATE = 0.01


def features(texts) -> np.ndarray:
    counts = rule_counts(texts)
    lengths = np.log1p(np.stack([counts["n_words"], counts["n_lines"]], axis=1))
    return np.concatenate([np.sqrt(np.maximum(rule_shares(counts), 0)), lengths], axis=1)


class GoodTexts:
    """A network with one hidden layer, fitted by the non-negative risk of good and unlabelled rows."""

    def __init__(self, good: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.centre, self.scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
        good, unlabelled = self._scaled(good), self._scaled(unlabelled)
        width = good.shape[1]
        self.parts = [rng.normal(0, 1 / np.sqrt(width), (width, HIDDEN)), np.zeros(HIDDEN),
                      rng.normal(0, 1 / np.sqrt(HIDDEN), HIDDEN), np.zeros(1)]
        mean = [np.zeros_like(p) for p in self.parts]
        square = [np.zeros_like(p) for p in self.parts]
        rows = np.concatenate([good, unlabelled])
        is_good = np.arange(len(rows)) < len(good)
        for step in range(1, STEPS + 1):
            hidden = np.tanh(rows @ self.parts[0] + self.parts[1])
            score = 1 / (1 + np.exp(-np.clip(hidden @ self.parts[2] + self.parts[3], -30, 30)))
            # The sigmoid loss: 1 - score for calling a row good, score for calling it bad.
            slope = score * (1 - score)
            bad_risk = score[~is_good].mean() - prior * score[is_good].mean()
            if bad_risk >= 0:
                each = np.where(is_good, -2 * prior / len(good), 1 / len(unlabelled)) * slope
            else:
                each = np.where(is_good, prior / len(good), -1 / len(unlabelled)) * slope
            back = each[:, None] * self.parts[2] * (1 - hidden * hidden)
            change = [rows.T @ back, back.sum(axis=0), hidden.T @ each, np.array([each.sum()])]
            for part, grad, m, s in zip(self.parts, change, mean, square, strict=True):
                grad = grad + 1e-5 * part
                m += 0.1 * (grad - m)
                s += 0.01 * (grad * grad - s)
                part -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)

    def _scaled(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.centre) / self.scale, -5, 5)

    def score(self, rows: np.ndarray) -> np.ndarray:
        hidden = np.tanh(self._scaled(rows) @ self.parts[0] + self.parts[1])
        return 1 / (1 + np.exp(-np.clip(hidden @ self.parts[2] + self.parts[3], -30, 30)))


def fit(documents: DataFrame, labels: DataFrame) -> GoodTexts | None:
    """Fit on at most ``GOOD_TEXTS`` good texts and ``UNLABELLED_TEXTS`` texts whatever their label."""
    prior, many = labels.agg(F.avg((F.col("label") == 1).cast("double")), F.count("label")).first()
    if not many or not prior:
        return None
    drawn = [sample(documents, ids, limit).toPandas()["text"].tolist() for ids, limit in
             ((labels.where("label = 1"), GOOD_TEXTS), (documents, UNLABELLED_TEXTS))]
    good, unlabelled = (np.concatenate([features(part) for part in slices(pa.array(x, pa.string()))])
                        for x in drawn)
    return GoodTexts(good, unlabelled, prior)


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score, predicted``; ``labels`` has ``doc_id`` and ``label``, 1 for good texts."""
    model = documents.sparkSession.sparkContext.broadcast(fit(documents, labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                scores = (np.full(len(texts), 0.5) if model.value is None
                          else model.value.score(features(texts)))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(texts.first, len(texts)), pa.array(scores),
                     pa.array((scores >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        score, f"doc_id {id_type}, score double, predicted int")

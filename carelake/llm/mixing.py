"""Weight documents so that a corpus meets target token shares per domain.

A document needn't belong to one domain: a classifier trained on a labelled table gives its posterior
over domains. Each document then gets a rate, the number of times it should be read, such that the
expected tokens of every domain match the targets. The rates solve a non-negative least-squares
problem by projected gradient steps. A step needs one small vector of sums over all documents, so
Spark adds those up, and a document's rate is a function of the steps so far: no state is stored.

Defined cases: a NULL or empty text has no tokens and its rate follows from equal posteriors. Without
labels, or with a single domain, every rate is 1. Domains that the targets don't name keep their
present share. Targets that no rates can meet, as when the texts of two domains can't be told apart, are met
as nearly as the steps come, and a warning in the log names the shares reached. Rows are weighted one by one; repeated rows get equal rates.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.tables import labelled_sample, text_key, written
from carelake.llm.text_arrays import Texts, byte_grams, slices, whole_grams, words

LOG = logging.getLogger(__name__)
PER_DOMAIN = 1_000  # labelled texts of each domain that the classifier learns from at most
GRAM, BITS = 4, 16
STEPS = 12
CLOSE = 1e-3  # stop when no domain is further from its target, as a share of all tokens


class DomainClassifier:
    """Naive Bayes over hashed byte n-grams; a fitted temperature makes its posteriors honest."""

    def __init__(self, domains: list[str], texts: list[str | None]):
        self.names, of = np.unique(np.array(domains, object).astype(str), return_inverse=True)
        counts = np.full((len(self.names), 1 << BITS), 0.5)
        for part in slices(pa.array(texts, pa.string())):
            owner = np.repeat(of[part.first:part.first + len(part)], np.diff(part.offsets))
            grams, whole = byte_grams(part.lowered().data, GRAM, BITS), whole_grams(part.offsets, GRAM)
            for domain in range(len(self.names)):
                counts[domain] += np.bincount(grams[whole & (owner == domain)], minlength=1 << BITS)
        logs = np.log(counts / counts.sum(axis=1, keepdims=True))
        self.logs = (logs - logs.mean(axis=0)).astype(np.float32)
        self.heat = 1.0
        if len(self.names) > 1:
            means = np.concatenate([self._means(p) for p in slices(pa.array(texts, pa.string()))])
            losses = []
            for heat in (heats := 2.0 ** np.arange(0, 11)):
                self.heat = heat
                losses.append(-np.log(self._softmax(means)[np.arange(len(of)), of] + 1e-9).mean())
            self.heat = heats[int(np.argmin(losses))]

    def _means(self, texts: Texts) -> np.ndarray:
        grams, whole = byte_grams(texts.lowered().data, GRAM, BITS), whole_grams(texts.offsets, GRAM)
        # Summed text by text, so that a text's posterior doesn't depend on its neighbours.
        sums = [np.add.reduceat(np.where(whole, row[grams], 0).astype(np.float64), texts.offsets[:-1]) for row in self.logs]
        return np.stack(sums, axis=1) / np.maximum(np.diff(texts.offsets) - GRAM + 1, 1)[:, None]

    def _softmax(self, means: np.ndarray) -> np.ndarray:
        raised = self.heat * (means - means.max(axis=1, keepdims=True))
        return np.exp(raised) / np.exp(raised).sum(axis=1, keepdims=True)

    def posterior(self, texts: Texts) -> np.ndarray:
        out = self._softmax(self._means(texts))
        out[np.diff(texts.offsets) == 1] = 1 / len(self.names)
        return out


def smoothed(tokens: dict[str, float], power: float = 0.7) -> dict[str, float]:
    """Target shares between the present ones (power 1) and equal ones (power 0)."""
    raised = {name: max(count, 0.0) ** power for name, count in tokens.items()}
    total = sum(raised.values()) or 1.0
    return {name: value / total for name, value in raised.items()}


def document_rates(documents: DataFrame, labels: DataFrame, targets: dict[str, float] | None = None,
                   least: float = 0.0) -> DataFrame:
    """``doc_id, text_key, n_tokens, domains, posterior, rate`` of every document.

    ``labels`` has ``doc_id`` and the domain as ``label``. ``targets`` are shares per domain; by
    default the present ones, smoothed. With ``least`` at 0 the corpus keeps its size. With ``least``
    above 0 no rate falls below it, and the corpus grows until every domain fits its share.
    """
    spark = documents.sparkSession
    sample = labelled_sample(documents, labels, PER_DOMAIN).toPandas()
    id_type = documents.schema["doc_id"].dataType.simpleString()
    keyed = documents.select("doc_id", text_key(documents).alias("text_key"), "text")
    if sample["label"].nunique() < 2:
        return keyed.select("doc_id", "text_key", F.lit(None).cast("long").alias("n_tokens"),
                            F.array().cast("array<string>").alias("domains"),
                            F.array().cast("array<double>").alias("posterior"), F.lit(1.0).alias("rate"))
    model = spark.sparkContext.broadcast(DomainClassifier(sample["label"].tolist(), sample["text"].tolist()))
    names = model.value.names.tolist()

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                posterior = model.value.posterior(texts).astype(np.float64)
                ends = np.arange(len(texts) + 1, dtype=np.int32) * posterior.shape[1]
                rows = slice(texts.first, texts.first + len(texts))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][rows], batch["text_key"][rows], pa.array(words(texts).counts()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(posterior.ravel()))],
                    ["doc_id", "text_key", "n_tokens", "posterior"])

    table = written(keyed.mapInArrow(classify, f"doc_id {id_type}, text_key long, n_tokens long, "
                                               "posterior array<double>"), "domain-posteriors")
    size = range(len(names))
    part = [F.col("posterior")[k] for k in size]
    present = np.array(table.agg(*[F.sum(F.col("n_tokens") * part[k]).alias(f"s{k}") for k in size],
                                 *[F.sum(F.col("n_tokens") * part[i] * part[j]).alias(f"h{i}_{j}")
                                   for i in size for j in size]).first(), float)
    present = np.nan_to_num(present)
    present, curve = present[:len(names)], present[len(names):].reshape(len(names), -1)
    if present.sum() == 0:
        return table.select("doc_id", "text_key", "n_tokens", _names(names), "posterior",
                            F.lit(1.0).alias("rate"))
    shares = dict(zip(names, present / present.sum(), strict=True))
    shares.update({k: v for k, v in (targets or smoothed(shares)).items() if k in shares})
    wanted = np.array([shares[n] for n in names]) / sum(shares.values())
    total = present.sum()
    if least > 0:
        total = max(least * present[k] / wanted[k] for k in size if wanted[k] > 0)
    wanted = wanted * total
    # Steps are taken in the metric of the problem's curvature, so that a dozen is plenty.
    metric = np.linalg.pinv(curve + 1e-9 * np.trace(curve) * np.eye(len(names)))
    rate = F.lit(1.0)
    steps: list[np.ndarray] = []
    while True:
        rate = _rate(part, steps, least)
        sums = table.agg(*[F.sum(F.col("n_tokens") * rate * part[k]) for k in size]).first()
        gap = np.array(sums, float) - wanted
        if np.abs(gap).max() <= CLOSE * total:
            break
        if len(steps) == STEPS:
            reached = {n: f"{(g + w) / total:.4f} for {w / total:.4f}" for n, g, w in zip(names, gap, wanted, strict=True)}
            LOG.warning("target shares not met; reached %s", reached)
            break
        steps.append(metric @ gap)
    return table.select("doc_id", "text_key", "n_tokens", _names(names), "posterior",
                        _rate(part, steps, least).alias("rate"))


def _names(names: list[str]):
    return F.array(*[F.lit(n) for n in names]).alias("domains")


def _rate(posterior: list, steps: list[np.ndarray], least: float):
    """A document's rate after the given steps, each followed by the projection onto the allowed rates."""
    start = F.lit(1.0)
    moves = F.array(*[sum((p * float(s) for p, s in zip(posterior, step, strict=True)), F.lit(0.0))
                      for step in steps]) if steps else F.array().cast("array<double>")
    return F.aggregate(moves, start, lambda rate, move: F.greatest(F.lit(float(least)), rate - move))


def copies(rate, *key):
    """Whole number of times to read a document: its rate, rounded up or down by a hash of its key."""
    chance = F.pmod(F.xxhash64(F.lit("copies"), *key), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")).cast("int")


def mix(documents: DataFrame, labels: DataFrame, targets: dict[str, float] | None = None,
        least: float = 1.0) -> DataFrame:
    """``documents``, each row as often as its rate says, all columns kept."""
    rates = (document_rates(documents, labels, targets, least)
             .select(F.col("doc_id").alias("doc_"), F.col("text_key").alias("key_"), "rate").distinct())
    packed = documents.select(F.struct(*[documents[f"`{c}`"] for c in documents.columns]).alias("row"),
                              documents["doc_id"].alias("doc"), text_key(documents).alias("key"))
    joined = packed.join(rates, F.col("doc").eqNullSafe(F.col("doc_")) & (F.col("key") == F.col("key_")))
    repeated = F.explode(F.array_repeat(F.lit(0), copies(F.col("rate"), "doc", "key")))
    return joined.select("row", repeated).select("row.*")

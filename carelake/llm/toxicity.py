"""Score texts for toxicity with subword embeddings and a linear softmax, trained together.

A word's vector is the mean of the vectors of its character n-grams, so a misspelling shares most of
its vector with the word it hides. The vectors of a passage of a few words are averaged and go into a
linear softmax; a text is as toxic as its most toxic passage, however long the rest is. A passage starts
at every word, so it doesn't matter where in a text a phrase begins. Training
softens that maximum, which tells it which passages of a text carry the label.

The model is linear after the average, so scoring needs one number per n-gram.

Defined cases: a NULL or empty text has only the bias as its score. Repeated rows get equal scores.
Without labels of both kinds every score is the share of toxic labels, or 0 without any.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carelake.llm.tables import labelled_sample
from carelake.llm.text_arrays import Texts, Words, byte_grams, slices, word_hashes, words

SIZES = (3, 4, 5, 6)  # bytes of an n-gram, with the space at either end of a word
BITS = 18
WIDTH = 4  # numbers in an embedding
PASSAGE = 2  # words
PER_LABEL = 700  # labelled texts of each kind that training uses at most
STEPS = 50


def _passages(texts: Texts) -> tuple[np.ndarray, Words, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes after one space, words, first word and length of each passage, passages per text."""
    data = np.concatenate([[np.uint8(0x20)], texts.lowered().data])
    data[(data >= 0x09) & (data <= 0x0D)] = 0x20
    found = words(Texts(data, np.append(0, texts.offsets[1:] + 1), texts.first))
    counts = np.maximum(found.counts() - PASSAGE + 1, found.counts() > 0)  # a shorter text is one passage
    begin = np.arange(counts.sum()) + np.repeat(found.of_text[:-1] - np.cumsum(counts) + counts, counts)
    return data, found, begin, np.minimum(PASSAGE, np.repeat(found.counts(), counts)), counts


def _word_grams(found: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each n-gram size, the stretch of positions at which a word's n-grams begin."""
    for size in SIZES:
        yield size, found.starts - 1, np.maximum(found.starts - 1, found.ends + 2 - size)


class Toxicity:
    """``weights`` has one number per hashed n-gram: its embedding times the softmax weights."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights.astype(np.float32), bias

    def logits(self, texts: Texts) -> np.ndarray:
        data, found, begin, sizes, counts = _passages(texts)
        total, grams = np.zeros(len(found)), np.zeros(len(found))
        for size, start, stop in _word_grams(found):
            running = np.concatenate([[0.0], np.cumsum(self.weights[byte_grams(data, size, BITS)],
                                                       dtype=np.float64)])
            total += running[stop] - running[start]
            grams += stop - start
        logits = np.zeros(len(texts))
        if len(begin):
            word = total / np.maximum(grams, 1)
            passage = word[begin]
            for step in range(1, PASSAGE):
                longer = sizes > step
                passage[longer] += word[begin[longer] + step]
            passage /= PASSAGE
            full = counts > 0
            logits[full] = np.maximum.reduceat(passage, (np.cumsum(counts) - counts)[full])
        return logits

    def score(self, texts: Texts) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(texts) + self.bias, -30, 30)))


def train(texts: list[str | None], toxic: np.ndarray, seed: int = 5) -> Toxicity:
    """Fit embeddings and softmax by gradient steps over all given texts."""
    full = [words(p).counts() > 0 for p in slices(pa.array(texts, pa.string()))]
    full = np.concatenate([np.zeros(0, bool), *full])
    texts, toxic = [t for t, ok in zip(texts, full, strict=True) if ok], np.asarray(toxic, bool)[full]
    if not len(toxic) or toxic.all() or not toxic.any():
        share = toxic.mean() if len(toxic) else 0.0
        return Toxicity(np.zeros(1 << BITS), float(np.log((share + 1e-9) / (1 - share + 1e-9))))
    bags = _Bags(texts)
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (WIDTH, 1 << BITS)).astype(np.float32)
    softmax = rng.normal(0, 1, (WIDTH, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    weight = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum()).astype(np.float32)
    rates = [_Adam(vectors, 0.05), _Adam(softmax, 0.05), _Adam(bias, 0.05)]
    for _ in range(STEPS):
        passages = bags.passages(vectors)
        logits = SCALE * softmax.T @ passages
        lead = logits[1] - logits[0]
        top = np.maximum.reduceat(lead, bags.text_at)
        part = np.exp(lead - top[bags.text])
        total = np.add.reduceat(part, bags.text_at)
        score = 1 / (1 + np.exp(-np.clip(top + np.log(total) - np.log(bags.per_text)
                                         + bias[1] - bias[0], -30, 30)))
        error = weight * (score - toxic)
        each = (error / total)[bags.text] * part  # a text's error falls on its most toxic passages
        both = np.stack([-each, each]).astype(np.float32)
        change = [bags.spread(SCALE * softmax @ both), SCALE * passages @ both.T,
                  np.array([-error.sum(), error.sum()])]
        change[0] += DECAY * vectors
        for rate, by in zip(rates, change, strict=True):
            rate.step(by)
    weights = SCALE * (softmax[:, 1] - softmax[:, 0]) @ vectors
    weights[~bags.seen] = 0
    model = Toxicity(weights, 0.0)
    margins = np.concatenate([model.logits(part) for part in slices(pa.array(texts, pa.string()))])
    model.bias = -_best_cut(margins, toxic)
    return model


SCALE = 20.0  # a passage's vector is a mean of many small ones
DECAY = 3e-5


class _Adam:
    """Gradient steps scaled by running means of the gradient and of its square."""

    def __init__(self, values: np.ndarray, rate: float):
        self.values, self.rate, self.steps = values, rate, 0
        self.mean, self.square = np.zeros_like(values), np.zeros_like(values)

    def step(self, gradient: np.ndarray) -> None:
        self.steps += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient * gradient - self.square)
        mean, square = self.mean / (1 - 0.9 ** self.steps), self.square / (1 - 0.99 ** self.steps)
        self.values -= self.rate * mean / (np.sqrt(square) + 1e-8)


class _Bags:
    """Training texts as passages of distinct words, and distinct words as bags of n-grams."""

    def __init__(self, texts: list[str | None]):
        grams, owners, hashed, lengths, per_text = [], [], [], [], []
        names = np.zeros(0, np.uint64)
        for part in slices(pa.array(texts, pa.string())):
            data, found, begin, sizes, counts = _passages(part)
            hashes = word_hashes(Texts(data, part.offsets, 0), found)
            distinct, one = np.unique(hashes, return_index=True)
            new = one[~np.isin(distinct, names)]
            for size, start, stop in _word_grams(found):
                many = (stop - start)[new]
                at = np.arange(many.sum()) + np.repeat(start[new] - np.cumsum(many) + many, many)
                grams.append(byte_grams(data, size, BITS)[at])
                owners.append(np.repeat(hashes[new], many))
            names = np.union1d(names, distinct)
            hashed.append(hashes[np.arange(sizes.sum()) + np.repeat(begin - np.cumsum(sizes) + sizes, sizes)])
            lengths.append(sizes)
            per_text.append(counts)
        self.word = np.searchsorted(names, np.concatenate(hashed))
        owner = np.searchsorted(names, np.concatenate(owners))
        order = np.argsort(owner, kind="stable")
        self.gram, owner = np.concatenate(grams)[order], owner[order]
        self.gram_at = np.searchsorted(owner, np.arange(len(names)))
        self.gram_count = np.diff(self.gram_at, append=len(owner)).astype(np.float32)
        lengths, counts = np.concatenate(lengths), np.concatenate(per_text)
        self.passage_at = np.cumsum(lengths) - lengths
        self.passage = np.repeat(np.arange(len(lengths)), lengths)
        self.length = np.maximum(lengths, PASSAGE).astype(np.float32)
        self.per_text = counts
        self.text_at = np.cumsum(counts) - counts
        self.text = np.repeat(np.arange(len(counts)), counts)
        self.by_gram = np.argsort(self.gram, kind="stable")
        ordered = self.gram[self.by_gram]
        self.gram_first = np.flatnonzero(np.diff(ordered, prepend=-1))
        self.gram_names = ordered[self.gram_first]
        self.gram_word = owner[self.by_gram]
        self.by_word = np.argsort(self.word, kind="stable")
        self.word_first = np.flatnonzero(np.diff(self.word[self.by_word], prepend=-1))
        self.seen = np.zeros(1 << BITS, bool)
        self.seen[self.gram] = True

    def passages(self, vectors: np.ndarray) -> np.ndarray:
        word = [np.add.reduceat(row[self.gram], self.gram_at) / self.gram_count for row in vectors]
        return np.stack([np.add.reduceat(row[self.word], self.passage_at) / self.length for row in word])

    def spread(self, error: np.ndarray) -> np.ndarray:
        """What an error of each passage's vector means for the n-gram vectors."""
        out = np.zeros((len(error), 1 << BITS), np.float32)
        for own, row in zip(out, error / self.length, strict=True):
            word = np.add.reduceat(row[self.passage[self.by_word]], self.word_first) / self.gram_count
            own[self.gram_names] = np.add.reduceat(word[self.gram_word], self.gram_first)
        return out


def _best_cut(margins: np.ndarray, toxic: np.ndarray) -> float:
    """The cut with the fewest wrong labels; in the middle between the margins on either side."""
    order = np.argsort(margins)
    wrong = np.concatenate([[0], np.cumsum(toxic[order])]) + np.concatenate(
        [np.cumsum(~toxic[order][::-1])[::-1], [0]])
    best = np.flatnonzero(wrong == wrong.min())
    padded = np.concatenate([[margins[order[0]] - 1], margins[order], [margins[order[-1]] + 1]])
    gaps = padded[best + 1] - padded[best]
    cut = best[np.argmax(gaps)]
    return float((padded[cut] + padded[cut + 1]) / 2)


def score_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score, predicted`` of every document.

    ``labels`` has ``doc_id`` and ``label``, 1 for toxic; training draws its texts from ``documents``.
    """
    sample = labelled_sample(documents, labels, PER_LABEL).toPandas()
    model = documents.sparkSession.sparkContext.broadcast(
        train(sample["text"].tolist(), sample["label"].to_numpy() == 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                scores = model.value.score(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(texts.first, len(texts)), pa.array(scores),
                     pa.array((scores >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        score, f"doc_id {id_type}, score double, predicted int")

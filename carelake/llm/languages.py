"""Tell the language of a text with bit-sliced Bloom filters of character n-grams.

One table serves all languages: a cell holds one bit per language, and the AND of an n-gram's cells
has a bit for every language that knows it. A text's n-grams are counted per language, the count
expected from false positives is taken off, and the language with the most known n-grams wins. Each
language enters its most typical n-grams: those in far more of its sample texts than chance has it.

Defined cases: a text that is NULL or has no letter is ``und`` with score 0; so is every text when
nothing can be learned. On equal counts the language first in alphabetical order wins. Equal texts get equal
answers, whatever texts lie beside them. Long texts are read whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carelake.llm.tables import labelled_sample
from carelake.llm.text_arrays import Texts, byte_grams, slices, whole_grams

SIZES = (3, 4, 5)  # bytes of an n-gram
PER_LANGUAGE = 500  # sample texts of each language
TYPICAL = 4_000  # n-grams of each size that a language enters at most
CELLS = 1 << 19
PROBES = 2
WORD = 64  # a cell has as many words of so many bits as the languages need


class LanguageFilter:
    def __init__(self, names: list[str], grams: list[np.ndarray]):
        """``grams`` has the 32-bit n-gram hashes that each language enters."""
        self.names = names
        self.cells = np.zeros((-(-len(names) // WORD), CELLS), np.uint64)
        for language, own in enumerate(grams):
            for cell in self._places(own):
                self.cells[language // WORD, cell] |= np.uint64(1 << language % WORD)
        filled = [np.mean(self.cells[k // WORD] >> np.uint64(k % WORD) & np.uint64(1))
                  for k in range(len(names))]
        self.false = np.array(filled) ** PROBES

    @staticmethod
    def _places(grams: np.ndarray) -> Iterator[np.ndarray]:
        mixed = grams.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        for probe in range(PROBES):
            yield (mixed >> np.uint64(20 * (probe + 1) + 4)).astype(np.int64) & (CELLS - 1)

    def known(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Share of each text's n-grams that each language knows, corrected; whether it has letters."""
        found = np.zeros((len(self.names), len(texts)))
        total = sum(np.maximum(np.diff(texts.offsets) - size + 1, 0) for size in SIZES)
        for grams, whole in _grams(texts):
            first, *more = self._places(grams)
            for word, cells in enumerate(self.cells):
                masks = cells[first]
                for place in more:
                    masks &= cells[place]
                for bit, language in enumerate(range(word * WORD, min((word + 1) * WORD, len(self.names)))):
                    hits = (masks >> np.uint64(bit) & np.uint64(1)).astype(np.int64) * whole
                    found[language] += np.add.reduceat(hits, texts.offsets[:-1])
        expected = self.false[:, None] * total
        return np.maximum(found - expected, 0) / (1 - self.false[:, None]) / np.maximum(total, 1), has_letters(texts)


def _grams(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed n-grams of each size, and which of them lie in one text; the others count nowhere."""
    data = texts.lowered().data
    for size in SIZES:
        yield byte_grams(data, size, 30), whole_grams(texts.offsets, size)


def has_letters(texts: Texts) -> np.ndarray:
    data = texts.lowered().data
    plain = np.add.reduceat(((data >= 97) & (data <= 122)).astype(np.int64), texts.offsets[:-1]) > 0
    for row in np.flatnonzero(~plain):
        own = data[texts.offsets[row]:texts.offsets[row + 1]].tobytes().decode("utf-8", "replace")
        plain[row] = any(map(str.isalpha, own))
    return plain


def learn(languages: list[str], texts: list[str]) -> LanguageFilter | None:
    """Enter the typical n-grams of each language."""
    names, of = np.unique(np.array(languages, object).astype(str), return_inverse=True)
    if not len(names):
        return None
    per_size: list[list[np.ndarray]] = [[] for _ in SIZES]
    for part in slices(pa.array(texts, pa.string())):
        row = np.repeat(np.arange(len(part)), np.diff(part.offsets)).astype(np.uint64)
        for size, (grams, whole) in enumerate(_grams(part)):
            seen = np.unique((row << np.uint64(32) | grams.astype(np.uint64))[whole])  # once per text
            language = of[part.first + (seen >> np.uint64(32)).astype(np.int64)].astype(np.uint64)
            per_size[size].append(language << np.uint64(32) | (seen & np.uint64(0xFFFFFFFF)))
    entered: list[list[np.ndarray]] = [[] for _ in names]
    samples = np.bincount(of)
    for parts in per_size:
        keys, counts = np.unique(np.concatenate(parts), return_counts=True)
        language, grams = (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF))
        share = counts / samples[language]
        distinct, back = np.unique(grams, return_inverse=True)
        everywhere = np.bincount(back, share, len(distinct))[back]
        typical = (counts > 1) & (share * len(names) > 1.5 * everywhere) if len(names) > 1 else counts > 0
        for bit in range(len(names)):
            own = np.flatnonzero((language == bit) & typical)
            own = own[np.argsort(-counts[own], kind="stable")][:TYPICAL]
            entered[bit].append(grams[own])
    return LanguageFilter(names.tolist(), [np.concatenate(x) for x in entered])


def predict_languages(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, lang_pred, score``; ``labels`` has ``doc_id`` and the language as ``label``.

    The score is the winner's part of the n-grams that any language knows.
    """
    sample = labelled_sample(documents, labels, PER_LANGUAGE).where("text is not null").toPandas()
    model = documents.sparkSession.sparkContext.broadcast(
        learn(sample["label"].tolist(), sample["text"].tolist()))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                names, score = ["und"] * len(texts), np.zeros(len(texts))
                if model.value is not None:
                    known, letters = model.value.known(texts)
                    best = known.argmax(axis=0)
                    score = np.where(letters, known.max(axis=0) / np.maximum(known.sum(axis=0), 1e-12), 0)
                    names = [model.value.names[i] if ok else "und"
                             for i, ok in zip(best.tolist(), letters.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(texts.first, len(texts)), pa.array(names, pa.string()),
                     pa.array(score)], ["doc_id", "lang_pred", "score"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        predict, f"doc_id {id_type}, lang_pred string, score double")

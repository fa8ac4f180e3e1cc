"""Quality rules for texts, and an isolation forest that rejects texts with unusual rule statistics.

The rules count words, characters in words, symbols, repeated lines and words in repeated windows of
three words. A text fails outright when it has fewer than 50 words or when more than half of its
words lie in repeated windows. The forest judges the rest: random splits of the statistics isolate
an unusual text after few steps. All labelled good texts are counted in the regions that the splits
make, and all labelled rows of both kinds set the path length below which a text is rejected.

Defined cases: a NULL text has no words and fails; a NULL label isn't used; without labelled rows
only the outright rules apply. Rows are judged one by one, so repeated rows get equal verdicts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.tables import written
from carelake.llm.text_arrays import (
    Texts,
    mix,
    repeats,
    segment_hash,
    slices,
    spread,
    whole_windows,
    windows,
    word_hashes,
    words,
)

RULES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
EXTRA = ["n_upper", "n_letters", "n_lines", "n_chars"]
MIN_WORDS = 50
SYMBOLS = np.zeros(256, np.int64)
SYMBOLS[list(b"#*$%&|<>")] = 1

TREES = 200
TREE_ROWS = 256  # path lengths are those expected of trees that each hold so many of the rows
DEPTH = 8
STEPS = 1000  # path lengths are told apart to this part of a step when the threshold is set
GOOD_KEPT = 0.995  # share of labelled good texts that the threshold must keep


def _sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[ends] - total[starts]


def rule_counts(texts: Texts) -> dict[str, np.ndarray]:
    """The statistics of each text in a slice, as whole numbers."""
    data, (begin, end) = texts.data, (texts.offsets[:-1], texts.offsets[1:] - 1)
    found = words(texts)
    rows = np.arange(len(texts))
    code_points = (data & 0xC0) != 0x80
    per_word = _sums(code_points, found.starts, found.ends)

    def by_text(values: np.ndarray) -> np.ndarray:
        return _sums(values, found.of_text[:-1], found.of_text[1:])

    at = whole_windows(found, 3)
    text_of = np.repeat(rows, found.counts())
    text_salt = mix(rows.astype(np.uint64) + np.uint64(1))
    repeated = at[repeats(windows(word_hashes(texts, found), 3)[at] ^ text_salt[text_of[at]])]
    in_repeat = spread(repeated, repeated + 3, len(found))

    breaks = data == 0x0A
    breaks[end] = True
    line_end = np.flatnonzero(breaks)
    line_start = np.concatenate([[0], line_end[:-1] + 1])
    line_text = np.searchsorted(texts.offsets, line_start, "right") - 1
    full = np.searchsorted(found.starts, line_end) > np.searchsorted(found.starts, line_start)
    hasher = segment_hash(1)
    keys = hasher.of(hasher.running(data), line_start, line_end) ^ text_salt[line_text]
    keys, owner = keys[full], line_text[full]
    _, first = np.unique(keys, return_index=True)
    duplicate_lines = np.bincount(owner, minlength=len(texts)) - np.bincount(owner[first],
                                                                            minlength=len(texts))
    upper = (data >= 65) & (data <= 90)
    letters = upper | ((data >= 97) & (data <= 122)) | (data >= 0xC3)
    return {"n_words": found.counts(), "word_chars": by_text(per_word),
            "n_symbols": _sums(SYMBOLS[data], begin, end), "n_dup_lines": duplicate_lines,
            "n_repeat_words": by_text(in_repeat), "n_upper": _sums(upper, begin, end),
            "n_letters": _sums(letters, begin, end),
            "n_lines": np.bincount(line_text, minlength=len(texts)),
            "n_chars": _sums(code_points, begin, end)}


def rule_shares(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Statistics that don't grow with the length of a text, one column each, for the forest."""
    n_words, n_chars = np.maximum(counts["n_words"], 1), np.maximum(counts["n_chars"], 1)
    return np.stack([
        counts["word_chars"] / n_words, counts["n_symbols"] / n_words,
        counts["n_dup_lines"] / counts["n_lines"].clip(1), counts["n_repeat_words"] / n_words,
        counts["n_upper"] / np.maximum(counts["n_letters"], 1), counts["n_letters"] / n_chars,
    ], axis=1)


def base_failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    n_words = counts["n_words"]
    return (n_words < MIN_WORDS) | (100 * counts["n_repeat_words"] > 50 * n_words)


class IsolationForest:
    """Random trees as arrays; a short mean path marks an unusual row.

    Columns and splits are drawn from the range of the rows alone. How many rows lie in each leaf can
    therefore be counted anywhere and added up; ``fill`` turns those counts into path lengths.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray, trees: int = TREES, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.column = np.zeros((trees, 2 ** DEPTH), np.int8)
        self.split = np.zeros((trees, 2 ** DEPTH))
        self.path = np.zeros((trees, 2 ** DEPTH))
        # Splits reach past the rows, so that others outside their range part from them early.
        margin = (high - low) * 0.5 + 0.02
        lower, upper = (np.tile(x, (trees, 1, 1)) for x in (low - margin, high + margin))
        for depth in range(DEPTH):
            nodes = slice(2 ** depth, 2 ** (depth + 1))
            column = rng.integers(len(low), size=lower.shape[:2])
            place = column[:, :, None]
            split = rng.uniform(*(np.take_along_axis(x, place, 2) for x in (lower, upper)))
            self.column[:, nodes], self.split[:, nodes] = column, split[:, :, 0]
            less, more = upper.copy(), lower.copy()
            np.put_along_axis(less, place, split, 2)
            np.put_along_axis(more, place, split, 2)
            lower, upper = (np.stack(x, axis=2).reshape(trees, -1, len(low)) for x in ((lower, more), (less, upper)))

    def leaves(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """The leaf of each row, tree by tree."""
        index = np.arange(len(rows))
        for column, split in zip(self.column, self.split, strict=True):
            node = np.ones(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + (rows[index, column[node]] >= split[node])
            yield node - 2 ** DEPTH

    def fill(self, counts: np.ndarray) -> None:
        """Set path lengths from the number of rows in each leaf of each tree."""
        rows = counts[0].sum()
        share = min(1.0, TREE_ROWS / rows)
        self.path = 1 + _unbuilt_path(counts * share)
        for depth in range(1, DEPTH):
            held = counts.reshape(len(counts), 2 ** depth, -1).sum(axis=2)
            self.path += np.repeat(1 - (1 - share) ** held, 2 ** (DEPTH - depth), axis=1)

    def path_lengths(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for path, leaf in zip(self.path, self.leaves(rows), strict=True):
            total += path[leaf]
        return total / len(self.path)


def _unbuilt_path(rows: np.ndarray) -> np.ndarray:
    """Mean further path in a random tree over so many rows."""
    many = np.maximum(rows, 2)
    return np.where(rows < 2, 0.0, 2 * (np.log(many - 1) + 0.5772156649) - 2 * (many - 1) / many)


def count_rules(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of each document, stored, as they are read more than once."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                counts = rule_counts(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(texts.first, len(texts))]
                    + [pa.array(counts[c].astype(np.int64)) for c in RULES + EXTRA], ["doc_id", *RULES, *EXTRA])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    columns = ", ".join(f"{c} long" for c in RULES + EXTRA)
    return written(documents.select("doc_id", "text").mapInArrow(count, f"doc_id {id_type}, {columns}"), "rules")


def _counts_in(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    return {c: batch[c].to_numpy(zero_copy_only=False) for c in RULES + EXTRA}


def fit_rules(counted: DataFrame, labels: DataFrame) -> tuple[IsolationForest, float] | None:
    """Fill the forest with all labelled good texts and set its threshold from all labelled rows.

    ``counted`` comes from ``count_rules``. Tasks pass on ranges and counts only, whose number doesn't
    grow with the rows.
    """
    labelled = counted.join(labels.where("quality is not null").select(
        "doc_id", (F.col("quality") == 1).alias("good")), "doc_id").drop("doc_id")

    def told(tell, schema: str) -> DataFrame:
        """What ``tell`` makes of the shares and labels of each batch's texts that pass the outright rules."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts = _counts_in(batch)
                open_ = ~base_failed(counts)
                if open_.any():
                    columns = tell(rule_shares(counts)[open_], batch["good"].to_numpy(zero_copy_only=False)[open_])
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], [x.split()[0] for x in schema.split(", ")])
        return labelled.mapInArrow(run, schema)

    def spans(shares: np.ndarray, good: np.ndarray):
        own = shares[good]
        return (np.arange(shares.shape[1]), *((own.min(axis=0), own.max(axis=0)) if len(own) else
                                              (np.full(shares.shape[1], np.inf), np.full(shares.shape[1], -np.inf))),
                np.full(shares.shape[1], len(own)))

    bounds = (told(spans, "place long, low double, high double, n long").groupBy("place")
              .agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n").alias("n")).orderBy("place").toPandas())
    if not len(bounds) or bounds["n"][0] < 2:
        return None
    forest = IsolationForest(bounds["low"].to_numpy(), bounds["high"].to_numpy())

    def held(shares: np.ndarray, good: np.ndarray):
        size = 2 ** DEPTH
        counts = np.concatenate([np.bincount(leaf, minlength=size) for leaf in forest.leaves(shares[good])])
        return np.flatnonzero(counts), counts[counts > 0]

    filled = told(held, "leaf long, n long").groupBy("leaf").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(forest.path.size)
    counts[filled["leaf"].to_numpy()] = filled["n"].to_numpy()
    forest.fill(counts.reshape(forest.path.shape))

    def reached(shares: np.ndarray, good: np.ndarray):
        return np.ceil(forest.path_lengths(shares) * STEPS).astype(np.int64), good.astype(np.int64)

    lengths = (told(reached, "step long, good long").groupBy("step")
               .agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad")).orderBy("step").toPandas())
    return forest, _threshold(*(lengths[c].to_numpy() for c in ("step", "good", "bad"))) / STEPS


def _threshold(steps: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
    """The cut with the fewest wrong verdicts among those that keep ``GOOD_KEPT`` of the good rows, from the
    number of rows of both kinds at each step."""
    lost, caught = (np.concatenate([[0], np.cumsum(x)]) for x in (good, bad))
    gain = np.where(lost <= (1 - GOOD_KEPT) * good.sum() + 0.5, caught - lost, -1)
    cut = int(np.argmax(gain))
    if cut == 0:
        return -np.inf
    above = steps[cut] - 1 if cut < len(steps) else steps[-1] + STEPS
    return float((steps[cut - 1] + above) / 2)


def _verdicts(counts: dict[str, np.ndarray], model: tuple[IsolationForest, float] | None):
    failed = base_failed(counts)
    if model is None:
        return failed, ~failed, np.full(len(failed), np.nan)
    forest, threshold = model
    lengths = forest.path_lengths(rule_shares(counts))
    return failed, ~failed & (lengths > threshold), lengths


def judge(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, the five counts, ``base_failed``, ``kept`` and ``path_length``."""
    counted = count_rules(documents)
    model = documents.sparkSession.sparkContext.broadcast(fit_rules(counted, labels))

    def verdict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            failed, kept, lengths = _verdicts(_counts_in(batch), model.value)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(batch[c] for c in RULES), pa.array(failed), pa.array(kept), pa.array(lengths)],
                ["doc_id", *RULES, "base_failed", "kept", "path_length"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    columns = ", ".join(f"{c} long" for c in RULES)
    return counted.mapInArrow(
        verdict, f"doc_id {id_type}, {columns}, base_failed boolean, kept boolean, path_length double")


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose text passes, with all their columns."""
    model = documents.sparkSession.sparkContext.broadcast(fit_rules(count_rules(documents), labels))
    place = documents.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(place)):
                kept = _verdicts(rule_counts(texts), model.value)[1]
                yield batch.slice(texts.first, len(texts)).filter(pa.array(kept))

    return documents.mapInArrow(keep, documents.schema)

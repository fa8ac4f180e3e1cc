"""Remove passages that a corpus has already shown: exact deduplication of word windows.

A window is a run of ``size`` consecutive words of one text. A word goes if some window that covers
it also starts earlier in the corpus: in a text with a smaller ``doc_id``, or earlier in the same
text. Windows are judged on the input, so the result doesn't depend on any order of removal.

Two passes read the texts. The first builds a count-min sketch of all windows. The second takes only
the windows that the sketch holds to be repeated, keeps the earliest of each inside its task as far as it
holds them at once, and compares the rest across tasks by a 96-bit hash. A window that occurs in every third text so leaves a
task once, not once per text. Windows travel in runs that share an anchor, the smallest hash of the
eight-word phrases inside: equal windows share it too, so they meet, and a run of seven costs one row.
A phrase is far rarer than a word, so a common word doesn't bring a large part of all windows together.

Defined cases: a NULL or empty text has no words; a NULL ``doc_id`` counts as smaller than all
others; rows that share a ``doc_id`` are the same document for the order of windows, and each gets
a row of its own (two equal rows don't remove each other's words). Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm import count_min
from carelake.llm.text_arrays import (
    Texts,
    Words,
    slices,
    spread,
    whole_windows,
    windows,
    word_hashes,
    words,
)

NO_ID = -(1 << 63)
RUNS = "anchor long, doc long, text_key int, first int, last int, hashes binary"
WINDOW = np.dtype([("high", "<u8"), ("low", "<u4")])
GATHERED = 16 << 20  # bytes of hashes that are compared at once, full anchors at least
HELD = 1 << 20  # windows that a task gathers before it hands them on
PHRASE = 8  # words that windows with one anchor share, at most half a window


def _windows(texts: Texts, found: Words, size: int, seed: int) -> np.ndarray:
    return windows(word_hashes(texts, found, seed), size)


def repeated_windows(documents: DataFrame, size: int = 20, held: int = HELD) -> DataFrame:
    """Stretches ``first..last`` of windows that start earlier elsewhere, as lists per document.

    A task compares about ``held`` windows among themselves before it hands them on; the rest of the
    comparison is done where equal windows meet, so the result doesn't depend on it.
    """
    spark = documents.sparkSession
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    width = count_min.width_for(total // 6)

    def hashes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for texts in slices(batch["text"]):
            found = words(texts)
            yield _windows(texts, found, size, 1)[whole_windows(found, size)]

    shared = spark.sparkContext.broadcast(
        count_min.repeated_cells(documents.select("text"), hashes, width))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[np.ndarray] = []

        def hand_on() -> Iterator[pa.RecordBatch]:
            rows = np.concatenate(parts)
            parts.clear()
            later = _starts_earlier(rows)
            yield from _runs(rows[later], False)
            rows = rows[~later]
            yield from _runs(rows, True)

        for batch in batches:
            ids = batch["doc"].to_numpy()
            keys = batch["text_key"].to_numpy()
            for texts in slices(batch["text"]):
                found = words(texts)
                at = whole_windows(found, size)
                hashes = word_hashes(texts, found, 1)
                high = windows(hashes, size)[at]
                maybe = count_min.maybe_repeated(high, shared.value, width)
                if not maybe.any():
                    continue
                at, high = at[maybe], high[maybe]
                text = np.searchsorted(found.of_text, at, "right") - 1
                part = np.empty(len(at), PLACED)
                part["high"], part["low"] = high, _windows(texts, found, size, 2)[at] >> np.uint64(32)
                part["doc"], part["text_key"] = ids[texts.first + text], keys[texts.first + text]
                part["first"] = at - found.of_text[text]
                part["anchor"] = _anchors(hashes, size)[at].view(np.int64)
                parts.append(part)
                if sum(map(len, parts)) >= held:
                    yield from hand_on()
        if parts:
            yield from hand_on()

    return (_keyed(documents).mapInArrow(candidates, RUNS)
            .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare, RUNS)
            .groupBy("doc", "text_key")
            .agg(F.collect_list(F.col("first").cast("long") * F.lit(1 << 32) + F.col("last"))
                 .alias("runs")))


PLACED = np.dtype([("high", "<u8"), ("low", "<u4"), ("doc", "i8"), ("text_key", "i4"), ("first", "i4"),
                   ("anchor", "i8")])


def _anchors(hashes: np.ndarray, size: int) -> np.ndarray:
    """The smallest phrase hash inside every window of ``size`` words."""
    phrase = max(1, min(PHRASE, size // 2))
    return _least(windows(hashes, phrase), size - phrase + 1)


def _least(hashes: np.ndarray, size: int) -> np.ndarray:
    """The smallest value of every ``size`` consecutive ones."""
    width = 1
    while 2 * width <= size:
        hashes = np.minimum(hashes[:-width], hashes[width:])
        width *= 2
    return np.minimum(hashes[:len(hashes) - size + width], hashes[size - width:])


def _starts_earlier(rows: np.ndarray) -> np.ndarray:
    """True for windows that also start at an earlier place among ``rows``."""
    order = np.lexsort((rows["first"], rows["doc"], rows["low"], rows["high"]))
    high, low = rows["high"][order], rows["low"][order]
    new = np.concatenate([[True], (high[1:] != high[:-1]) | (low[1:] != low[:-1])])
    head = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    later = np.empty(len(rows), bool)
    later[order] = ((rows["doc"][order] != rows["doc"][head])
                    | (rows["first"][order] != rows["first"][head]))
    return later


def _runs(rows: np.ndarray, with_hashes: bool) -> Iterator[pa.RecordBatch]:
    """Consecutive windows of a text as one row; with hashes, only those that share their anchor."""
    rows = rows[np.lexsort((rows["first"], rows["text_key"], rows["doc"]))]
    if not len(rows):
        return
    new = np.ones(len(rows), bool)
    new[1:] = ((np.diff(rows["doc"]) != 0) | (np.diff(rows["text_key"]) != 0) | (np.diff(rows["first"]) != 1))
    if with_hashes:
        new[1:] |= np.diff(rows["anchor"]) != 0
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(rows))
    hashes = np.empty(len(rows), WINDOW)
    hashes["high"], hashes["low"] = rows["high"], rows["low"]
    for at in range(0, len(starts), 50_000):
        a, b = starts[at:at + 50_000], ends[at:at + 50_000]
        if with_hashes:
            bounds = np.append(a, b[-1]) - a[0]
            packed = pa.Array.from_buffers(pa.binary(), len(a), [
                None, pa.py_buffer((bounds * WINDOW.itemsize).astype(np.int32).tobytes()),
                pa.py_buffer(hashes[a[0]:b[-1]].tobytes())])
        else:
            packed = pa.nulls(len(a), pa.binary())
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(np.ascontiguousarray(rows[c][a])) for c in ("anchor", "doc", "text_key", "first")),
             pa.array(np.ascontiguousarray(rows["first"][b - 1])), packed],
            ["anchor", "doc", "text_key", "first", "last", "hashes"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows that start earlier elsewhere; ``batches`` come in the order of anchors."""
    held: list[pa.RecordBatch] = []
    waiting = 0
    for batch in batches:
        known = batch.filter(pc.is_null(batch["hashes"]))
        if known.num_rows:
            yield known
        open_ = batch.filter(pc.is_valid(batch["hashes"]))
        if not open_.num_rows:
            continue
        if waiting > GATHERED:
            anchors = open_["anchor"].to_numpy()
            same = int(np.searchsorted(anchors, held[-1]["anchor"][-1].as_py(), "right"))
            if same < len(anchors):  # the last anchor held ends here
                yield from _repeated_runs(pa.Table.from_batches([*held, open_.slice(0, same)]))
                held, waiting, open_ = [], 0, open_.slice(same)
        held.append(open_)
        waiting += open_.nbytes
    if held:
        yield from _repeated_runs(pa.Table.from_batches(held))


def _repeated_runs(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Runs of those windows in ``table`` that also start earlier, compared over all of its rows."""
    first = table["first"].to_numpy()
    sizes = table["last"].to_numpy() - first + 1
    hashes = np.frombuffer(b"".join(table["hashes"].to_pylist()), WINDOW)
    rows = np.empty(len(hashes), PLACED)
    rows["high"], rows["low"] = hashes["high"], hashes["low"]
    for column in ("anchor", "doc", "text_key"):
        rows[column] = np.repeat(table[column].to_numpy(), sizes)
    rows["first"] = np.arange(len(rows)) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
    yield from _runs(rows[_starts_earlier(rows)], False)


def _keyed(documents: DataFrame) -> DataFrame:
    """The texts with a key that is never NULL: the document's id and a hash of its text."""
    return documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"),
                            F.hash("text").alias("text_key"), "text", "doc_id")


def remove_repeats(documents: DataFrame, size: int = 20, keep_text: bool = False, held: int = HELD
                   ) -> DataFrame:
    """Per document: ``doc_id, n_words, n_removed, kept_sha256``, with ``keep_text`` also ``text``.

    ``text`` holds the kept words joined by one space; ``kept_sha256`` is the hash of its UTF-8
    bytes in lower-case hexadecimal.
    """
    runs = repeated_windows(documents, size, held)
    texts = _keyed(documents).join(runs, ["doc", "text_key"], "left").select("doc_id", "text", "runs")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["runs"]
            packed = lists.flatten().to_numpy()
            bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())])
            for part in slices(batch["text"]):
                found = words(part)
                own = slice(bounds[part.first], bounds[part.first + len(part)])
                start = np.repeat(found.of_text[:-1],
                                  np.diff(bounds[part.first:part.first + len(part) + 1]))
                gone = spread(start + (packed[own] >> 32),
                              start + (packed[own] & 0xFFFFFFFF) + size, len(found))
                kept = ~gone
                inside = spread(found.starts[kept], found.ends[kept] + 1, len(part.data))
                out = part.data[inside]
                out[np.cumsum(found.ends[kept] + 1 - found.starts[kept]) - 1] = 0x20
                lengths = np.concatenate(
                    [[0], np.cumsum(np.where(kept, found.ends + 1 - found.starts, 0))])
                ends = lengths[found.of_text]
                joined = memoryview(out.tobytes())
                kept_texts = [joined[a:max(a, b - 1)]
                              for a, b in zip(ends[:-1], ends[1:], strict=True)]
                removed = np.concatenate([[0], np.cumsum(gone)])[found.of_text]
                columns = [batch["doc_id"].slice(part.first, len(part)), pa.array(found.counts()),
                           pa.array(np.diff(removed)),
                           pa.array([hashlib.sha256(x).hexdigest() for x in kept_texts], pa.string())]
                names = ["doc_id", "n_words", "n_removed", "kept_sha256"]
                if keep_text:
                    columns.append(pa.array([str(x, "utf-8") for x in kept_texts], pa.string()))
                    names.append("text")
                yield pa.RecordBatch.from_arrays(columns, names)

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_words long, n_removed long, kept_sha256 string"
    return texts.mapInArrow(cut, schema + ", text string" * keep_text)

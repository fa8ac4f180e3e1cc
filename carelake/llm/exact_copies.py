"""Find texts that are equal but for the case of A-Z, by merging sorted digest runs in rounds.

Every partition sorts its digests into runs, one for each range of the digest space, holding a
digest once with its number of copies and the row that stays. Rounds then merge ``FAN_IN`` runs of
a range into one, until a range has a single run. A group of copies of any size so shrinks to one
entry per run before anything is exchanged, and a range holds a bounded number of digests.

A digest is the SHA-256 of the normalised text together with its length in bytes. The row with the
largest ``doc_id`` stays.

Defined cases: a NULL text counts as empty; a NULL ``doc_id`` is smaller than all others; of rows
that agree in text and ``doc_id``, exactly one stays. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.tables import keep_listed, text_key, written
from carelake.llm.text_arrays import slices

FAN_IN = 16
RANGE_ROWS = 200_000  # digests that one run of a range holds on average when no text repeats
NO_ID = -(1 << 63)
ENTRY = np.dtype([("digest", "V40"), ("doc", "i8"), ("row", "i8"), ("copies", "i8")])
RUNS = "range int, run long, entries binary"


def text_digests(documents: DataFrame) -> DataFrame:
    """``row, doc_id, text_key, digest`` of every document; ``row`` numbers the written rows."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for texts in slices(batch["text"]):
                data = memoryview(texts.lowered().data.tobytes())
                found += [hashlib.sha256(data[a:b - 1]).digest() + int(b - 1 - a).to_bytes(8, "big")
                          for a, b in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist(),
                                          strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(found, pa.binary())],
                ["doc_id", "text_key", "digest"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", text_key(documents).alias("text_key"), "text")
    return written(rows.mapInArrow(digest, f"doc_id {id_type}, text_key long, digest binary")
                   .withColumn("row", F.monotonically_increasing_id()), "digests")


def merge_sorted(entries: np.ndarray) -> np.ndarray:
    """One entry per digest, in digest order: copies added up, the largest (doc, row) kept."""
    raw = np.ascontiguousarray(entries["digest"]).view(">u8").reshape(-1, 5)
    order = np.lexsort((entries["row"], entries["doc"], *raw.T[::-1]))
    entries, raw = entries[order], raw[order]
    last = np.append((raw[1:] != raw[:-1]).any(axis=1), True)
    total = np.cumsum(entries["copies"])[last]
    out = entries[last]
    out["copies"] = np.diff(total, prepend=0)
    return out


def surviving_copies(digests: DataFrame) -> DataFrame:
    """``digest, keep_doc, keep_row, copies``: one row per distinct text."""
    total, last_row = digests.agg(F.count("*"), F.coalesce(F.max("row"), F.lit(0))).first()
    ranges = total // RANGE_ROWS + 1

    def sort_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.zeros(batch.num_rows, ENTRY)
            rows["digest"] = np.frombuffer(b"".join(batch["digest"].to_pylist()), "V40")
            rows["doc"], rows["row"] = batch["doc"].to_numpy(), batch["row"].to_numpy()
            rows["copies"] = 1
            yield from cut(merge_sorted(rows), int(rows["row"][0]))

    def cut(rows: np.ndarray, run: int) -> Iterator[pa.RecordBatch]:
        lead = np.ascontiguousarray(rows["digest"]).view(">u4").reshape(-1, 10)[:, 0]
        own = lead.astype(np.int64) * ranges >> 32
        bounds = np.flatnonzero(np.diff(own, prepend=-1, append=ranges))
        out = [(int(own[a]), run, rows[a:b].tobytes())
               for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[0] for x in out], pa.int32()), pa.array([x[1] for x in out], pa.int64()),
             pa.array([x[2] for x in out], pa.binary())], ["range", "run", "entries"])

    def merge(key: tuple[pa.Scalar, ...], parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = [np.frombuffer(x.as_py(), ENTRY) for part in parts for x in part["entries"]]
        yield pa.RecordBatch.from_arrays(
            [pa.array([key[0].as_py()], pa.int32()), pa.array([key[1].as_py()], pa.int64()),
             pa.array([merge_sorted(np.concatenate(runs)).tobytes()], pa.binary())],
            ["range", "run", "entries"])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch["entries"]:
                rows = np.frombuffer(packed.as_py(), ENTRY)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([bytes(x) for x in rows["digest"]], pa.binary()),
                     *(pa.array(np.ascontiguousarray(rows[c])) for c in ("doc", "row", "copies"))],
                    ["digest", "keep_doc", "keep_row", "copies"])

    sorted_runs = digests.select("digest", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
                                 .alias("doc"), "row").mapInArrow(sort_partition, RUNS)
    # Runs are numbered from the first row they hold; the partition is in the upper bits.
    runs = sorted_runs.withColumn("run", F.shiftright("run", 33))
    left = (last_row >> 33) + 1
    while True:
        left = -(-left // FAN_IN)
        runs = (runs.withColumn("run", F.floor(F.col("run") / FAN_IN) if left > 1 else F.lit(0))
                .groupBy("range", "run").applyInArrow(merge, RUNS))
        if left <= 1:
            return runs.mapInArrow(unpack, "digest binary, keep_doc long, keep_row long, copies long")


def exact_copies(documents: DataFrame) -> DataFrame:
    """Per document: ``doc_id, keep_id, group_size, kept, text_sha256, text_key``."""
    digests = text_digests(documents)
    id_type = documents.schema["doc_id"].dataType
    return digests.join(surviving_copies(digests), "digest").select(
        "doc_id", F.when(F.col("keep_doc") != NO_ID, F.col("keep_doc")).cast(id_type).alias("keep_id"),
        F.col("copies").alias("group_size"), (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex(F.substring("digest", 1, 32))).alias("text_sha256"), "text_key")


def drop_copies(documents: DataFrame) -> DataFrame:
    """``documents`` with one row for each distinct text, all columns kept."""
    return keep_listed(documents, exact_copies(documents).where("kept"))

"""Byte-level BPE encoding and decoding with a given vocabulary of ranked byte strings.

Texts are cut into pieces without a regular expression. Every code point gets a class from a table;
piece ends then follow from classes of neighbours and from the run that a code point lies in, which
running maxima over the whole array tell. Distinct pieces of a slice are merged all at once: each
step merges, in every piece, the adjacent pair with the lowest rank. Merged pieces are cached under their
bytes.

Pieces are: a contraction ('s 't 're 've 'm 'll 'd), a run of letters, of numbers or of other
characters, each with one space before it if there is one, and runs of white space; the last white
space before a piece is left to it when it is a space and stands alone otherwise.

Defined cases: a NULL text is empty and has no tokens. Rows are encoded one by one; other columns of
the documents are kept by ``encode`` and named by the caller.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.text_arrays import Texts, slices

LETTER, NUMBER, OTHER, SPACE = 0, 1, 2, 3
CACHED = 300_000  # distinct pieces that a worker remembers


@lru_cache(maxsize=1)
def classes() -> np.ndarray:
    """Class of every code point, as the reference encoder's own Unicode tables have it.

    Those tables are newer than Python's. An encoder with single bytes for tokens returns the bytes of what
    its pattern matches and skips the rest, so it lists the letters, numbers and white space it knows.
    """
    import tiktoken

    table = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single = {bytes([b]): b for b in range(256)}
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        listed = tiktoken.Encoding("listing", pat_str=pattern, mergeable_ranks=single, special_tokens={})
        table[np.frombuffer(bytes(listed.encode_ordinary(every)).decode().encode("utf-32-le"), np.uint32)] = kind
    return table


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of UTF-8 bytes, and the byte that each begins at."""
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    if len(starts) == len(data):
        return data.astype(np.uint32), starts
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    return points, starts


def piece_starts(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """True where a piece begins. ``first`` marks the first code point of each text."""
    size = len(points)
    kind = classes()[points]
    index = np.arange(size)
    before = np.concatenate([[OTHER], kind[:-1]])
    change = first | (kind != before)
    last = np.append(change[1:], True)  # the run of a class ends here
    text_end = np.append(first[1:], True)
    starts = change.copy()
    # The last white space before a word leaves the run: a space opens the word's piece.
    lead = (kind == SPACE) & last & ~text_end
    starts |= lead
    joined = np.concatenate([[False], (lead & (points == 0x20))[:-1]])
    starts &= ~joined
    # A contraction is a piece when a piece would begin at its apostrophe.
    quote = np.flatnonzero((points == 0x27) & starts & ~joined)
    if len(quote):
        padded = np.append(points, [0, 0, 0]).astype(np.int64)
        text = np.cumsum(first)
        text = np.append(text, [-1, -1, -1])
        one, two = padded[quote + 1], padded[quote + 2]
        same1, same2 = text[quote + 1] == text[quote], text[quote + 2] == text[quote]
        short = same1 & np.isin(one, [ord(c) for c in "stmd"])
        pair = one * 0x110000 + two
        long = same1 & same2 & ~short & np.isin(
            pair, [ord(a) * 0x110000 + ord(b) for a, b in ("re", "ve", "ll")])
        for chosen, length in ((short, 2), (long, 3)):
            at = quote[chosen]
            starts[at + 1] = False
            after = at + length
            after = after[after < size]
            # What follows begins a piece, unless a space before it already did.
            starts[after] = True
    return starts & (index >= 0)


class Vocabulary:
    """Ranked byte strings, and the rank of the string that two ranks merge into."""

    def __init__(self, lines: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)])
        self.step = len(self.tokens)
        merged = [(ranks[t[:i]] * self.step + ranks[t[i:]], rank) for t, rank in ranks.items()
                  for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        merged.sort()
        self.pairs = np.array([x[0] for x in merged], np.int64)
        self.merged = np.array([x[1] for x in merged], np.int64)
        # A table of pair hashes answers most look-ups, which find nothing, in one step.
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self._slot(self.pairs)] = True
        self.sizes = np.array([len(t) for t in self.tokens])
        self.spelled = np.frombuffer(b"".join(self.tokens), np.uint8)
        self.at = np.cumsum(self.sizes) - self.sizes
        width = len(str(self.step))
        decimals = b"".join(str(i).encode().ljust(width, b"\0") + b" " for i in range(self.step))
        self.decimals = np.frombuffer(decimals, np.uint8).reshape(self.step, width + 1)
        self._forget()

    def _forget(self) -> None:
        """Empty the cache: a number for each piece, and its stretch of ``known_ids``."""
        self.known: dict[bytes, int] = {}
        self.known_at = self.known_size = np.zeros(0, np.int64)
        self.known_ids = np.zeros(0, np.int32)

    @staticmethod
    def _slot(pairs: np.ndarray) -> np.ndarray:
        return (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(42)).astype(np.int64)

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank that each two neighbours merge into; ``step`` if they don't."""
        pairs = left * self.step + right
        out = np.full(len(pairs), self.step)
        some = np.flatnonzero(self.maybe[self._slot(pairs)])
        at = np.minimum(np.searchsorted(self.pairs, pairs[some]), len(self.pairs) - 1)
        out[some] = np.where(self.pairs[at] == pairs[some], self.merged[at], self.step)
        return out

    def merge(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of many pieces ``data[bounds[i]:bounds[i + 1]]``, and where each piece's begin."""
        ids = self.of_byte[data]
        piece = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        done_ids, done_piece = [], []
        while len(ids):
            rank = np.full(len(ids), self.step)
            inner = np.flatnonzero(piece[1:] == piece[:-1])
            rank[inner] = self.ranks_of(ids[inner], ids[inner + 1])
            begin = np.flatnonzero(np.diff(piece, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, begin), np.diff(begin, append=len(ids)))
            open_ = lowest < self.step
            done_ids.append(ids[~open_])
            done_piece.append(piece[~open_])
            merge = open_ & (rank == lowest)
            # In a run of equal pairs such as a-a-a, every second one merges, from the left.
            index = np.arange(len(ids))
            run = index - np.maximum.accumulate(np.where(merge, -1, index))
            merge &= run % 2 == 1
            ids = np.where(merge, rank, ids)
            keep = open_ & ~np.concatenate([[False], merge[:-1]])
            ids, piece = ids[keep], piece[keep]
        ids, piece = np.concatenate(done_ids), np.concatenate(done_piece)
        order = np.argsort(piece, kind="stable")
        return ids[order], np.searchsorted(piece[order], np.arange(len(bounds)))

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of a slice, and where the ids of each text begin."""
        ends = texts.offsets[1:] - 1
        real = np.ones(len(texts.data), bool)
        real[ends] = False
        data = texts.data[real]
        offsets = texts.offsets - np.arange(len(texts.offsets))
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(texts.offsets), np.int64)
        points, at = code_points(data)
        first = np.zeros(len(points) + 1, bool)
        first[np.searchsorted(at, offsets)] = True
        starts = at[piece_starts(points, first[:-1])]
        bounds = np.append(starts, len(data)).astype(np.int32)
        pieces = pa.Array.from_buffers(pa.binary(), len(starts), [
            None, pa.py_buffer(bounds.tobytes()), pa.py_buffer(data.tobytes())]).dictionary_encode()
        place = self._places(pieces.dictionary.to_pylist())[pieces.indices.to_numpy()]
        sizes = self.known_size[place]
        ids = self.known_ids[_stretches(self.known_at[place], sizes)]
        return ids, np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(starts, offsets)]

    def _places(self, pieces: list[bytes]) -> np.ndarray:
        """Numbers of distinct pieces in the cache; those that it lacks are merged first."""
        if len(self.known) > CACHED:
            self._forget()
        new = [piece for piece in pieces if piece not in self.known]
        if new:
            sizes = np.fromiter(map(len, new), np.int64, len(new))
            ids, cuts = self.merge(np.frombuffer(b"".join(new), np.uint8), np.concatenate([[0], np.cumsum(sizes)]))
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.known_at = np.concatenate([self.known_at, len(self.known_ids) + cuts[:-1]])
            self.known_size = np.concatenate([self.known_size, np.diff(cuts)])
            self.known_ids = np.concatenate([self.known_ids, ids.astype(np.int32)])
        return np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))

    def decimal(self, ids: np.ndarray) -> tuple[memoryview, np.ndarray]:
        """The ids in decimal, a space after each, and where each id's digits begin."""
        table = self.decimals[ids]
        filled = table != 0
        return memoryview(table[filled].tobytes()), np.concatenate([[0], np.cumsum(filled.sum(axis=1))])

    def decode(self, ids: np.ndarray) -> tuple[memoryview, np.ndarray]:
        """The bytes that ids stand for, and where each id's bytes begin."""
        sizes = self.sizes[ids]
        joined = self.spelled[_stretches(self.at[ids], sizes)]
        return memoryview(joined.tobytes()), np.concatenate([[0], np.cumsum(sizes)])


def _stretches(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indexes of the stretches that begin at ``starts``, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


_loaded: dict[str, Vocabulary] = {}


def _vocabulary(lines: bytes) -> Vocabulary:
    """One vocabulary per worker process, so that its cache outlives a task."""
    key = hashlib.sha256(lines).hexdigest()
    if key not in _loaded:
        _loaded[key] = Vocabulary(lines)
    return _loaded[key]


def read_ranks(spark: SparkSession, folder: str | None = None, name: str = "byte_bpe_50k.tiktoken"):
    """Broadcast a rank file: lines of a base64 byte string and its rank, a few hundred KB."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(documents: DataFrame, ranks, keep_ids: bool = False) -> DataFrame:
    """Per document: ``doc_id, n_tokens, ids_sha256, decoded_sha256``, with ``keep_ids`` also ``ids``.

    ``ids_sha256`` is taken of the decimal ids joined by one space, ``decoded_sha256`` of the bytes
    that the ids decode to, both in lower-case hexadecimal.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks.value)
        for batch in batches:
            for texts in slices(batch["text"]):
                ids, begin = vocabulary.encode(texts)
                written, digits = vocabulary.decimal(ids)
                spelled, letters = vocabulary.decode(ids)
                pairs = list(zip(digits[begin[:-1]].tolist(), digits[begin[1:]].tolist(), strict=True))
                hashes = [hashlib.sha256(written[a:max(a, b - 1)]).hexdigest() for a, b in pairs]
                pairs = list(zip(letters[begin[:-1]].tolist(), letters[begin[1:]].tolist(), strict=True))
                decoded = [hashlib.sha256(spelled[a:b]).hexdigest() for a, b in pairs]
                columns = [batch["doc_id"].slice(texts.first, len(texts)), pa.array(np.diff(begin)),
                           pa.array(hashes, pa.string()), pa.array(decoded, pa.string())]
                names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
                if keep_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(ids)))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return documents.select("doc_id", "text").mapInArrow(run, schema + ", ids array<int>" * keep_ids)


def decode(encoded: DataFrame, ranks) -> DataFrame:
    """``doc_id, text`` of rows with ``ids`` (NULL: empty); bytes that aren't UTF-8 become replacement characters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks.value)
        for batch in batches:
            lists = batch["ids"]
            spelled, letters = vocabulary.decode(lists.flatten().to_numpy())
            ends = letters[np.cumsum(lists.value_lengths().fill_null(0).to_numpy())].tolist()
            texts = [str(spelled[a:b], "utf-8", "replace")
                     for a, b in zip([0, *ends[:-1]], ends, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())],
                                             ["doc_id", "text"])

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", F.col("ids")).mapInArrow(run, f"doc_id {id_type}, text string")

"""Align the tokens of two tokenizers over a corpus and count which token ids go together.

Tokenizer A is a byte-level BPE, tokenizer B a piece model with byte fallback. Both cut the same bytes,
a space and the text. Where tokens of both end at the same byte, a group ends; every A token of a group
is linked with every B token of it. A pair of ids counts once for each document that holds it linked.

The corpus is first shuffled by full text, so each distinct text is tokenized and aligned once and its
pairs count as often as it occurs. Texts are aligned in blocks. A block names its distinct pairs once and
its texts refer to them, so only those names, not all links, travel to be counted and come back with
their corpus-wide counts. Last, measures join the documents that have the text.

Inside a block, both tokenizers see each distinct word once: neither lets a token run from a word over
the space behind it, which ``Tokenizers`` makes sure of for the given files.

Defined cases: a text that is NULL or empty, or that one of the tokenizers changes, has no tokens; its
numbers are 0 and its digest is empty. Repeated rows count each. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.tables import written
from carelake.llm.text_arrays import Texts, slices

BLOCK_BYTES = 4 << 20
ENCODED = 5_000  # words that tokenizer A gets at once; what it returns takes far more memory than ids
MEASURES = ["n_a", "n_b", "n_groups", "n_links"]
COLUMNS = ["block", "text_hash", "copies", *MEASURES, "groups_sha256", "places", "times", "pairs", "docs"]
ALIGNED = ("block long, text_hash string, copies long, n_a long, n_b long, n_groups long, n_links long, "
           "groups_sha256 string, places array<int>, times array<long>, pairs array<long>, docs array<long>")


def _alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable Latin-1 characters
    stand for themselves, the other bytes in order for characters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Tokenizers:
    """Both tokenizers with the bytes of each of their ids."""

    def __init__(self, byte_level: str, pieces: bytes):
        import sentencepiece
        import tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core already
        self.a = tokenizers.Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        letters = _alphabet()
        spelled = {i: bytes(letters.get(c, 0x3F) for c in t) for t, i in self.a.get_vocab().items()}
        self.spelled_a = _Spelling([spelled.get(i, b"") for i in range(max(spelled) + 1)])
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.spelled_b = _Spelling([bytes([int(p[1:-1], 16)]) if self.b.is_byte(i)
                                    else p.replace("▁", " ").encode() for i, p in enumerate(names)])
        split = json.loads(byte_level).get("pre_tokenizer") or {}
        self.by_word = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                        and not any("▁" in p.lstrip("▁") for p in names))

    def encode(self, words: list[str]) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """Ids of A and of B, each with the number of ids per word. Every word begins with a space, which
        B puts there itself."""
        a = [x.ids for at in range(0, len(words), ENCODED)
             for x in self.a.encode_batch_fast(words[at:at + ENCODED], add_special_tokens=False)]
        return _flat(a), _flat(self.b.encode([w[1:] for w in words], num_threads=1))


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int64, int(sizes.sum())), sizes


class _Spelling:
    """Bytes of every id."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(t) for t in tokens])
        self.at = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def matches(self, ids: np.ndarray, counts: np.ndarray, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Whether the ids of each word spell ``data[bounds[i]:bounds[i + 1]]``."""
        total = np.concatenate([[0], np.cumsum(self.sizes[ids])])
        size = np.diff(total[np.concatenate([[0], np.cumsum(counts)])])
        ok = size == np.diff(bounds)
        own = np.repeat(ok, counts)
        spelled = self.data[stretches(self.at[ids[own]], self.sizes[ids[own]])]
        wrong = spelled != data[stretches(bounds[:-1][ok], size[ok])]
        ok[np.repeat(np.flatnonzero(ok), size[ok])[wrong]] = False
        return ok


def stretches(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indexes of the stretches that begin at ``starts``, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the exact sum of the values of each."""
    if not len(keys):
        return keys, values
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(values[order], first)


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words begin in texts that each begin with a space: at that space, and at each single space
    between a character that surely isn't white space and one that isn't a space."""
    start = np.zeros(len(data), bool)
    before, after = data[1:-1], data[2:]
    solid = (before > 0x20) & (before < 0x7F)
    # Two-byte characters from U+00C0 on; other white space is U+0085, U+00A0 or has three bytes.
    solid |= (before >= 0x80) & (data[:-2] >= 0xC3) & (data[:-2] < 0xE0)
    start[2:-1] = (data[2:-1] == 0x20) & solid[:-1] & (after[1:] > 0x20)
    start[offsets[:-1]] = True
    return np.flatnonzero(start)


class _Block:
    """Alignment of the texts of one slice."""

    def __init__(self, texts: Texts, tools: Tokenizers):
        data = np.concatenate([[np.uint8(0x20)], texts.data[:-1]])  # a space before each text, none behind
        starts = word_starts(data, texts.offsets) if tools.by_word else texts.offsets[:-1]
        bounds = np.append(starts, len(data)).astype(np.int32)
        words = pa.Array.from_buffers(pa.string(), len(starts), [
            None, pa.py_buffer(bounds.tobytes()), pa.py_buffer(data.tobytes())]).dictionary_encode()
        self.word = words.indices.to_numpy()
        self.of_text = np.searchsorted(starts, texts.offsets)
        distinct = words.dictionary
        spelled = distinct.to_pylist()
        ends = np.frombuffer(distinct.buffers()[1], np.int32, len(distinct) + 1).astype(np.int64)
        letters = np.frombuffer(distinct.buffers()[2], np.uint8)
        (a, many_a), (b, many_b) = tools.encode(spelled)
        self.valid = (tools.spelled_a.matches(a, many_a, letters, ends)
                      & tools.spelled_b.matches(b, many_b, letters, ends))
        a, b = a[np.repeat(self.valid, many_a)], b[np.repeat(self.valid, many_b)]
        many_a, many_b = np.where(self.valid, many_a, 0), np.where(self.valid, many_b, 0)
        end_a, end_b = np.cumsum(tools.spelled_a.sizes[a]), np.cumsum(tools.spelled_b.sizes[b])
        common = np.intersect1d(end_a, end_b, assume_unique=True)
        group_a, group_b = np.searchsorted(common, end_a), np.searchsorted(common, end_b)
        word_of = np.zeros(len(common), np.int64)
        word_of[group_a] = np.repeat(np.arange(len(spelled)), many_a)
        in_a, in_b = np.bincount(group_a, minlength=len(common)), np.bincount(group_b, minlength=len(common))
        size = len(spelled)
        self.sums = np.stack([many_a, many_b, np.bincount(word_of, minlength=size),
                              summed_by(word_of, in_a * in_b, size)])
        self.written = _written(a, group_a, in_a, b, group_b, in_b, np.bincount(word_of, minlength=size))
        self._link(a, group_a, b, group_b, word_of, len(tools.spelled_a.sizes), len(tools.spelled_b.sizes))

    def _link(self, a, group_a, b, group_b, word_of, ids_a: int, ids_b: int) -> None:
        """Distinct pairs of each word with the number of their links. Equal ids of a group are taken
        together first, so a long run of one character doesn't multiply."""
        key_a, times_a = summed(group_a * ids_a + a, np.ones(len(a), np.int64))
        key_b, times_b = summed(group_b * ids_b + b, np.ones(len(b), np.int64))
        first = np.searchsorted(key_b, np.arange(len(word_of) + 1) * ids_b)
        group = key_a // ids_a
        many = np.diff(first)[group]
        at = stretches(first[group], many)
        pair = np.repeat(key_a % ids_a, many) * ids_b + key_b[at] % ids_b
        self.pairs, place = np.unique(pair, return_inverse=True)
        key, self.pair_times = summed(np.repeat(word_of[group], many) * max(len(self.pairs), 1) + place,
                                      np.repeat(times_a, many) * times_b[at])
        self.place = key % max(len(self.pairs), 1)
        self.place_at = np.searchsorted(key, np.arange(len(self.valid) + 1) * max(len(self.pairs), 1))

    def texts(self) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """Whether each text keeps its bytes, its measures and its digest of groups."""
        sums = np.add.reduceat(self.sums[:, self.word], self.of_text[:-1], axis=1)
        ok = np.logical_and.reduceat(self.valid[self.word], self.of_text[:-1])
        words, cuts = self.word.tolist(), self.of_text.tolist()
        digests = [hashlib.sha256(b"".join([self.written[w] for w in words[x:y]])[:-1]).hexdigest()
                   if good else "" for x, y, good in zip(cuts[:-1], cuts[1:], ok.tolist(), strict=True)]
        return ok, sums * ok, digests

    def text_pairs(self, ok: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, place in ``pairs`` and links of every distinct pair of every text."""
        text = np.repeat(np.arange(len(ok)), np.diff(self.of_text))
        own = ok[text]
        size = len(self.valid)
        key, count = summed(text[own] * size + self.word[own], np.ones(int(own.sum()), np.int64))
        word = key % size
        many = np.diff(self.place_at)[word]
        at = stretches(self.place_at[:-1][word], many)
        width = max(len(self.pairs), 1)
        key, times = summed(np.repeat(key // size, many) * width + self.place[at],
                            np.repeat(count, many) * self.pair_times[at])
        return key // width, key % width, times


def summed_by(keys: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    out = np.zeros(size, np.int64)
    np.add.at(out, keys, values)
    return out


def _written(a, group_a, in_a, b, group_b, in_b, groups: np.ndarray) -> list[bytes]:
    """The groups of each word as ``a1,a2|b1;``."""
    ids = [*map(str, a.tolist())], [*map(str, b.tolist())]
    ends = np.cumsum(in_a).tolist(), np.cumsum(in_b).tolist()
    x = y = 0
    parts = []
    for to_a, to_b in zip(*ends, strict=True):
        parts.append(f"{','.join(ids[0][x:to_a])}|{','.join(ids[1][y:to_b])};")
        x, y = to_a, to_b
    cuts = np.concatenate([[0], np.cumsum(groups)]).tolist()
    return ["".join(parts[i:j]).encode() for i, j in zip(cuts[:-1], cuts[1:], strict=True)]


_loaded: dict[str, Tokenizers] = {}


def _tools(files: tuple[str, bytes]) -> Tokenizers:
    """Tokenizers of this worker process, made once."""
    key = hashlib.sha256(files[0].encode() + files[1]).hexdigest()
    if key not in _loaded:
        _loaded[key] = Tokenizers(*files)
    return _loaded[key]


def read_tokenizers(spark: SparkSession, folder: str | None = None, byte_level: str = "byte_bpe_50k.json",
                    pieces: str = "piece_bpe_32k.model"):
    """Broadcast the two tokenizer files, a few megabytes together."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, byte_level), encoding="utf-8") as file:
        text = file.read()
    with open(os.path.join(folder, pieces), "rb") as file:
        return spark.sparkContext.broadcast((text, file.read()))


def aligned_texts(texts: DataFrame, tokenizers, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Distinct ``text, text_hash, copies`` aligned in blocks.

    A text's row has its measures, the ``places`` of its pairs in the block's list and the links of each.
    A block's row has no ``text_hash`` but its ``pairs`` and the number of documents with each.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tools = _tools(tokenizers.value)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch["text"], block_bytes):
                found = _Block(part, tools)
                ok, sums, digests = found.texts()
                text, place, times = found.text_pairs(ok)
                copies = batch["copies"].slice(part.first, len(part))
                docs = summed_by(place, copies.to_numpy()[text], len(found.pairs))
                held = docs > 0
                place = (np.cumsum(held) - 1)[place]
                cuts = pa.array(np.searchsorted(text, np.arange(len(part) + 1)).astype(np.int32))
                rows = len(part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(rows, block)), batch["text_hash"].slice(part.first, rows), copies,
                     *(pa.array(x) for x in sums), pa.array(digests, pa.string()),
                     pa.ListArray.from_arrays(cuts, pa.array(place.astype(np.int32))),
                     pa.ListArray.from_arrays(cuts, pa.array(times)),
                     pa.nulls(rows, pa.list_(pa.int64())), pa.nulls(rows, pa.list_(pa.int64()))], COLUMNS)
                one = [pa.nulls(1, t) for t in (pa.string(), *[pa.int64()] * 5, pa.string(),
                                                pa.list_(pa.int32()), pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block]), *one, pa.array([found.pairs[held]], pa.list_(pa.int64())),
                     pa.array([docs[held]], pa.list_(pa.int64()))], COLUMNS)
                block += 1

    return texts.select("text", "text_hash", "copies").mapInArrow(align, ALIGNED)


def pair_counts(aligned: DataFrame, ids_b: int) -> DataFrame:
    """``pair, a, b, docs, best``: documents with each linked pair of ids; whether no pair of ``a`` has more."""
    own = aligned.where("text_hash is null").select(F.explode(F.arrays_zip("pairs", "docs")).alias("x"))
    counts = own.groupBy(F.col("x.pairs").alias("pair")).agg(F.sum("x.docs").alias("docs"))
    ids = counts.select("pair", F.expr(f"pair div {ids_b}").alias("a"), (F.col("pair") % ids_b).alias("b"), "docs")
    tops = ids.groupBy("a").agg(F.max("docs").alias("top"))
    return ids.join(tops, "a").select("pair", "a", "b", "docs", (F.col("docs") == F.col("top")).alias("best"))


def measured_texts(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``text_hash`` and all measures of each distinct text."""
    asked = (aligned.where("text_hash is null").select(F.col("block").alias("asking"), F.posexplode("pairs").alias("place", "pair"))
             .join(counts.select("pair", "docs", "best"), "pair").select("asking", "place", "docs", "best"))
    texts = aligned.where("text_hash is not null").select("block", "text_hash", *MEASURES, "groups_sha256",
                                                          "places", "times")

    def measure(texts: pa.Table, answers: pa.Table) -> pa.Table:
        place = answers["place"].to_numpy()
        docs, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
        docs[place], best[place] = answers["docs"].to_numpy(), answers["best"].to_numpy()
        texts = texts.combine_chunks()
        own = texts["places"].combine_chunks()
        at, times = own.flatten().to_numpy(), texts["times"].combine_chunks().flatten().to_numpy()
        cuts = np.concatenate([[0], np.cumsum(own.value_lengths().to_numpy())])
        sums = [np.diff(np.concatenate([[0], np.cumsum(times * x[at])])[cuts]) for x in (best, docs)]
        kept = texts.select(["text_hash", *MEASURES, "groups_sha256"])
        return kept.append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1]))

    schema = ("text_hash string, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
              "n_best long, count_sum long")
    return texts.groupBy("block").cogroup(asked.groupBy("asking")).applyInArrow(measure, schema)


def link_tokens(documents: DataFrame, tokenizers) -> DataFrame:
    """Per document: ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``.

    ``n_best`` are the links whose pair is in as many documents as any pair of the same A id;
    ``count_sum`` adds up, over all links, the documents that hold the pair.
    """
    full = documents.where("text <> ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    aligned = written(aligned_texts(full.withColumn("text_hash", F.sha2("text", 256)), tokenizers), "aligned")
    measured = measured_texts(aligned, pair_counts(aligned, _tools(tokenizers.value).b.get_piece_size()))
    # Rows without a text get a key of their own each, so that they don't meet in one task.
    own = F.when(F.col("text") != "", F.sha2("text", 256)).otherwise(F.concat_ws("-", F.lit(""), "doc_id"))
    joined = documents.select("doc_id", own.alias("text_hash")).join(measured, "text_hash", "left")
    return joined.select("doc_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in (*MEASURES, "n_best", "count_sum")],
                         F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))

"""Audit how far the sources of a language differ in their terms.

Terms are runs of letters and of characters beyond ASCII. A source's smoothed share of a term is an
integer in billionths, and two shares differ by the square of their difference over their sum. All
arithmetic is exact, so equal corpora give equal reports.

Most terms are missing from most sources, and many have the same few counts. Each pair of sources
starts from the value that it would have if both lacked every term. Corrections follow for terms that one
source has, once per distinct share, and for terms that both have. The latter come from a frequent-pattern
tree: a term's nonzero shares in the order of sources are a path, equal beginnings of paths share their
nodes, and each node adds one correction per ancestor, times the terms below it. A task needs a batch of
sorted paths at a time for that, never the whole tree.

Defined cases: NULL in text, language or source is read as an empty string. Repeated rows count each, also
for the number of documents that have a term. A language without kept terms has pairs of value 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.tables import written
from carelake.llm.text_arrays import slices

SLICE_BYTES = 8 << 20
SHARES = 1_000_000_000
COMBINATIONS = 1 << 20  # of nodes and ancestors that are corrected at once

# Bytes that make up terms: A-Z, a-z and all bytes of characters beyond ASCII.
TERM = np.zeros(256, bool)
TERM[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def term_counts(documents: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences, and documents with the term, in parts to be added up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, sources = batch["lang"].dictionary_encode(), batch["source"].dictionary_encode()
            group = (langs.indices.to_numpy().astype(np.int64) * max(len(sources.dictionary), 1)
                     + sources.indices.to_numpy())
            for texts in slices(batch["text"], SLICE_BYTES):
                data = texts.lowered().data
                inside = TERM[data]
                edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
                starts, ends = edges[::2], edges[1::2]
                if not len(starts):
                    continue
                bounds = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
                terms = pa.Array.from_buffers(pa.string(), len(starts), [
                    None, pa.py_buffer(bounds.tobytes()), pa.py_buffer(data[inside].tobytes())])
                terms = terms.dictionary_encode()
                width = len(terms.dictionary)
                text = np.searchsorted(texts.offsets, starts, "right") - 1
                key, n = np.unique(text * width + terms.indices.to_numpy(), return_counts=True)
                key = group[texts.first + key // width] * width + key % width
                own, back = np.unique(key, return_inverse=True)
                total = np.zeros(len(own), np.int64)
                np.add.at(total, back, n)
                of = own // width
                yield pa.RecordBatch.from_arrays(
                    [langs.dictionary.take(pa.array(of // max(len(sources.dictionary), 1))),
                     sources.dictionary.take(pa.array(of % max(len(sources.dictionary), 1))),
                     terms.dictionary.take(pa.array(own % width)), pa.array(total),
                     pa.array(np.bincount(back, minlength=len(own)))],
                    ["lang", "source", "term", "n", "docs"])

    return _named(documents, "text").mapInArrow(count, "lang string, source string, term string, n long, docs long")


def _named(documents: DataFrame, *more: str) -> DataFrame:
    return documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
                              for c in ("lang", "source", *more)])


def share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in billionths, plus one; NULL without terms."""
    def whole(c: Column) -> Column:
        return c.cast("decimal(19,0)")
    above = (whole(count) + F.lit(2)) * F.lit(SHARES).cast("decimal(10,0)")
    below = F.nullif(whole(total) + whole(terms) * F.lit(2), F.lit(0).cast("decimal(20,0)"))
    return F.call_function("div", above, below) + F.lit(1)


def difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def shared_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections of source pairs for terms that both have, from sorted ``path, terms``.

    A path is a list of ``(source, share, share without the term)``. A row continues the node of the row
    before as far as their beginnings agree.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        lists, terms = batch["path"], batch["terms"].to_numpy()
        source, p, zero = (x.to_numpy() for x in lists.flatten().flatten())
        size = lists.value_lengths().to_numpy().astype(np.int64)
        start = np.cumsum(size) - size
        agree = np.ones(len(size), bool)  # with the row before, in all places so far
        agree[0] = False
        for depth in range(int(size.max())):
            rows = np.flatnonzero(size > depth)
            at = start[rows] + depth
            before = rows - 1
            same = agree[rows] & (size[before] > depth)
            other = start[before[same]] + depth
            same[same] = (source[at[same]] == source[other]) & (p[at[same]] == p[other])
            agree[:] = False
            agree[rows] = same
            if not depth:
                continue
            new = np.flatnonzero(~same)
            below = np.add.reduceat(terms[rows], new)  # terms in the node and below it
            many = max(1, COMBINATIONS // depth)
            for first in range(0, len(new), many):
                node = at[new[first:first + many]][:, None]
                above = start[rows[new[first:first + many]]][:, None] + np.arange(depth)
                change = (_difference(p[above], p[node]) - _difference(p[above], zero[node])
                          - _difference(zero[above], p[node]) + _difference(zero[above], zero[node]))
                yield _summed(source[above], source[node], change * below[first:first + many, None])


def _summed(a: np.ndarray, b: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    names_a, at_a = np.unique(a, return_inverse=True)
    names_b, at_b = np.unique(b, return_inverse=True)
    key = at_a.reshape(a.shape) * len(names_b) + at_b.reshape(b.shape)
    key, back = np.unique(key, return_inverse=True)
    total = np.zeros(len(key), np.int64)
    np.add.at(total, back.ravel(), values.ravel())
    return pa.RecordBatch.from_arrays([pa.array(names_a[key // len(names_b)]), pa.array(names_b[key % len(names_b)]),
                                       pa.array(total)], ["a", "b", "value"])


def _difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def audit(documents: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank`` of every source of every language.

    Part ``pair`` ranks the other sources of the language by how much their terms differ, all of them;
    part ``term`` ranks the terms that the source has more of than its language, ``top`` of them. Terms
    count when at least ``min_docs`` documents of the language have them.
    """
    counts = term_counts(documents).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"),
                                                                          F.sum("docs").alias("docs"))
    kept = written(counts.groupBy("lang", "term")
                   .agg(F.sum("docs").alias("docs"), F.sum("n").alias("total"),
                        F.collect_list(F.struct("source", "n")).alias("cells"))
                   .where(F.col("docs") >= min_docs), "kept-terms")
    cells = kept.select("lang", "term", "total", F.inline("cells"))
    of_lang = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("total").alias("lang_total"))
    none = F.lit(0).cast("long")
    groups = (_named(documents).distinct()
              .join(cells.groupBy("lang", "source").agg(F.sum("n").alias("own_total")), ["lang", "source"], "left")
              .join(of_lang, "lang", "left")
              .select("lang", "source", *[F.coalesce(c, none).alias(c) for c in ("own_total", "terms", "lang_total")])
              .withColumn("zero", share(none, F.col("own_total"), F.col("terms"))))
    # Numbered in the order of sources, which is the order of paths.
    groups = written(groups.orderBy("lang", "source").withColumn("id", F.monotonically_increasing_id()), "sources")
    scored = written(cells.join(groups, ["lang", "source"]).select(
        "lang", "source", "id", "zero", "term", share(F.col("n"), F.col("own_total"), F.col("terms")).alias("p"),
        share(F.col("total"), F.col("lang_total"), F.col("terms")).alias("q")), "term-shares")
    return _pairs(scored, groups).unionByName(_terms(scored, top))


def _pairs(scored: DataFrame, groups: DataFrame) -> DataFrame:
    a, b = (groups.select("lang", F.col("id").alias(x), F.col("zero").alias(f"zero_{x}"), F.col("terms").alias(f"terms_{x}"))
            for x in ("a", "b"))
    empty = a.join(b, "lang").where("a < b").select("a", "b", F.coalesce(
        F.col("terms_a") * difference(F.col("zero_a"), F.col("zero_b")), F.lit(0)).alias("value"))
    own = scored.groupBy("lang", F.col("id").alias("a"), "zero", "p").agg(F.count(F.lit(1)).alias("n"))
    change = F.col("n") * (difference(F.col("p"), F.col("zero_b")) - difference(F.col("zero"), F.col("zero_b")))
    one = own.join(b, "lang").where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"),
                                                     change.alias("value"))
    paths = written(scored.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("id", "p", "zero"))).alias("path"))
                    .groupBy("path").agg(F.count(F.lit(1)).alias("terms")), "term-paths")
    both = (paths.repartitionByRange("path").sortWithinPartitions("path")
            .mapInArrow(shared_terms, "a long, b long, value long"))
    found = empty.unionByName(one).unionByName(both).groupBy("a", "b").agg(F.sum("value").alias("value"))
    ways = F.explode(F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("other")),
                             F.struct(F.col("b").alias("id"), F.col("a").alias("other"))))
    named = (found.select("value", ways.alias("way")).select("value", "way.*")
             .join(groups.select("id", "lang", "source"), "id")
             .join(groups.select(F.col("id").alias("other"), F.col("source").alias("item")), "other"))
    return _ranked(named, "pair")


def _terms(scored: DataFrame, top: int) -> DataFrame:
    more = scored.where("p > q").select("lang", "source", F.col("term").alias("item"),
                                        difference(F.col("p"), F.col("q")).alias("value"))
    return _ranked(more, "term").where(F.col("rank") <= top)


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value",
                       F.row_number().over(order).cast("int").alias("rank"))


# The same report in DuckDB, straight from its definition: every pair of sources over every kept term.
REFERENCE_SQL = r"""
WITH docs AS (
    SELECT coalesce(lang, '') AS lang, coalesce(source, '') AS source, row_number() OVER () AS doc,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                        'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents),
words AS (SELECT lang, source, doc, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 10),
groups AS (SELECT DISTINCT lang, source FROM docs),
counts AS (SELECT lang, source, term, count(*) AS n FROM words GROUP BY ALL),
cells AS (SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n, k.n AS of_lang
          FROM groups g JOIN kept k USING (lang) LEFT JOIN counts c USING (lang, source, term)),
shares AS (
    SELECT lang, source, term, n,
           1 + 1000000000::HUGEINT * (n + 2)
               // (sum(n) OVER (PARTITION BY lang, source) + 2 * count(*) OVER (PARTITION BY lang, source)) AS p,
           1 + 1000000000::HUGEINT * (of_lang + 2)
               // (sum(of_lang) OVER (PARTITION BY lang, source) + 2 * count(*) OVER (PARTITION BY lang, source)) AS q
    FROM cells),
sums AS (SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
         FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
items AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(s.value, 0)::BIGINT AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN sums s ON s.lang = a.lang AND s.source = a.source AND s.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, ((p - q) * (p - q) // (p + q))::BIGINT FROM shares WHERE n > 0 AND p > q),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
           FROM items)
SELECT lang, source, part, item, value, rank FROM ranked WHERE part = 'pair' OR rank <= 10
"""

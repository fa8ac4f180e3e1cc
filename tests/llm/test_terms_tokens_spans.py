"""Source terms, token links and personal data against brute force, on invented odd rows.

Texts, names and numbers are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from carelake.llm import personal_data, source_terms, token_links

SCHEMA = "doc_id long, text string, lang string, source string, key string, n int"


def _texts(rng: random.Random, count: int) -> list[str | None]:
    words = ["".join(rng.choice("abcdé") for _ in range(rng.randint(1, 4))) for _ in range(60)]
    return [" ".join(rng.choice(words) for _ in range(rng.randint(1, 80))) for _ in range(count)]


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(8)
    texts = [*_texts(rng, 90), "", None, " ", "a", "Ab aB", "copy " * 30, "x" * 200_000, "▁ odd", "a\n b  c   d ",
             "“Don't” 's <|endoftext|> <s>", "\x00 a\x00b", "= " * 200, "你好 世界"]
    rows = [(i, t, rng.choice(["aa", "bb", None]), rng.choice(["s1", "s2", "s3", None]), "k", 1)
            for i, t in enumerate(texts)]
    rows += [rows[0], rows[0], (None, "Ab aB", "aa", "only here", None, None), (900, "z", "one source", "s1", None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


# ------------------------------------------------------------------ sources and their terms
def test_source_audit_equals_its_definition(documents):
    got = sorted(tuple(r) for r in source_terms.audit(documents).collect())
    db = duckdb.connect()
    db.register("documents", documents.toPandas())
    want = sorted(db.execute(source_terms.REFERENCE_SQL).fetchall())
    assert got == want
    assert {r[2] for r in got} == {"pair", "term"}


def test_source_audit_of_no_rows(documents):
    assert source_terms.audit(documents.limit(0)).collect() == []


def test_paths_share_nodes_only_where_they_begin_alike():
    import pyarrow as pa

    rng = random.Random(2)
    paths = Counter()
    for _ in range(300):
        own = tuple((s, rng.randint(10, 12), 9 + s % 2) for s in range(7) if rng.random() < 0.6)
        if own:
            paths[own] += 1
    ordered = sorted(paths)
    kind = pa.list_(pa.struct([("id", pa.int64()), ("p", pa.int64()), ("zero", pa.int64())]))
    batch = pa.RecordBatch.from_arrays(
        [pa.array([[{"id": s, "p": p * 10**8, "zero": z * 10**8} for s, p, z in x] for x in ordered], kind),
         pa.array([paths[x] for x in ordered])], ["path", "terms"])
    got, want = Counter(), Counter()
    for part in source_terms.shared_terms(iter([batch])):
        for r in part.to_pylist():
            got[r["a"], r["b"]] += r["value"]

    def f(p, q):
        return (p - q) ** 2 * 10**8 // (p + q)
    for path, terms in paths.items():
        for i, (a, p, p0) in enumerate(path):
            for b, q, q0 in path[i + 1:]:
                want[a, b] += terms * (f(p, q) - f(p, q0) - f(p0, q) + f(p0, q0))
    assert got == want


# ------------------------------------------------------------------ tokens of two tokenizers
needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def _aligned_one_by_one(rows, tools):
    """Measures by walking over both token lists of every whole text."""
    def spelled(spelling, token):
        return spelling.data[spelling.at[token]:][:spelling.sizes[token]].tobytes()

    docs, links_of = Counter(), []
    for doc, text in rows:
        a = tools.a.encode(" " + text, add_special_tokens=False).ids if text else []
        b = tools.b.encode(text) if text else []
        parts = [spelled(tools.spelled_a, t) for t in a], [spelled(tools.spelled_b, t) for t in b]
        if not text or any(b"".join(p) != (" " + text).encode() for p in parts):
            links_of.append((doc, None))
            continue
        groups, own, at, done = [], ([], []), [0, 0], [0, 0]
        while done != [len(a), len(b)]:
            side = int(at[0] > at[1])
            own[side].append((a, b)[side][done[side]])
            at[side] += len(parts[side][done[side]])
            done[side] += 1
            if at[0] == at[1]:
                groups.append(own)
                own = ([], [])
        links = [(x, y) for g, h in groups for x in g for y in h]
        docs.update(set(links))
        written = ";".join(",".join(map(str, g)) + "|" + ",".join(map(str, h)) for g, h in groups)
        links_of.append((doc, (len(a), len(b), len(groups), links, hashlib.sha256(written.encode()).hexdigest())))
    top = Counter()
    for (x, _), n in docs.items():
        top[x] = max(top[x], n)
    return Counter((doc, *((0,) * 6 + ("",) if not m else (
        *m[:3], len(m[3]), sum(docs[p] == top[p[0]] for p in m[3]), sum(docs[p] for p in m[3]), m[4])))
        for doc, m in links_of)


@needs_tokenizers
def test_token_links_equal_a_walk_over_whole_texts(spark, documents):
    files = token_links.read_tokenizers(spark)
    got = Counter(tuple(r) for r in token_links.link_tokens(documents, files).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect())
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    assert got == _aligned_one_by_one(rows, token_links.Tokenizers(*files.value))
    assert sum(r[1] == 0 for r in got) == 3  # NULL, empty, and the text whose sign stands for a space


@needs_tokenizers
def test_token_links_of_no_rows(spark, documents):
    assert token_links.link_tokens(documents.limit(0), token_links.read_tokenizers(spark)).collect() == []


# ------------------------------------------------------------------ personal data
def _exact_by_expression(text):
    """The formats as plain expressions, searched from every position."""
    def digits(m):
        return re.sub(r"[^0-9]", "", m.group())

    def checked(number):
        total = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(number)))
        return total % 10 == 0
    return {
        "email": [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)],
        "ip": [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
               if all(int(p) <= 255 for p in m.group().split("."))],
        "card": [m.span() for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
                 if 14 <= len(digits(m)) <= 19 and checked(digits(m))],
        "phone": [m.span() for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(digits(m)) <= 15]}


def test_exact_formats_equal_plain_expressions():
    rng = random.Random(1)
    parts = ["1", "2", "5", "0", "9", ".", ".", "@", "a", "b", "-", " ", "+", "(", ")", "_", "255", "é", "000", "@a.b",
             "4111 1111 1111 1111", "+1 (212) 555-0100"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 30)))
        assert personal_data.exact_spans(text) == _exact_by_expression(text)


def test_long_runs_take_linear_time():
    for text in ("1" * 300_000, "a" * 300_000, "1.2.3." * 50_000, "@a.b" * 50_000, "+1" * 100_000):
        personal_data.all_spans([text], {})


def _pages(rng):
    """Texts with made-up data in exact format."""
    def number(size):
        return "".join(rng.choice("0123456789") for _ in range(size))

    def card():
        return next(n for n in iter(lambda: number(16), None) if personal_data.luhn(n))
    kinds = [lambda: f"user{number(2)}@mail{number(1)}.example.com", lambda: ".".join(str(rng.randint(1, 254)) for _ in range(4)),
             card, lambda: f"+1 ({number(3)}) 555-{number(4)}", lambda: number(7), lambda: number(16)]
    for i in range(400):
        words = _texts(rng, 1)[0].split() + ["end", "of", "text"]
        words.insert(rng.randrange(len(words)), kinds[i % len(kinds)]())
        yield i, " ".join(words)


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(i, t, "aa", "s", None, None) for i, t in _pages(random.Random(3))]
    return spark.createDataFrame([*rows, (1000, None, None, None, None, None), (1001, "", None, None, None, None)], SCHEMA)


def test_exact_spans_stay_and_clean_texts_get_none(pages):
    texts = {r.doc_id: r.text or "" for r in pages.collect()}
    found = personal_data.find(pages, keep_text=True).collect()
    assert len(found) == len(texts)
    for r in found:
        exact = _exact_by_expression(texts[r.doc_id])
        base = sorted((a, personal_data.KINDS.index(k), b) for k, spans in exact.items() for a, b in spans)
        written = ",".join(f"{personal_data.KINDS[k]}:{a}:{b}" for a, k, b in base)
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [len(exact[k]) for k in personal_data.KINDS]
        assert r.base_sha256 == hashlib.sha256(written.encode()).hexdigest()
        assert r.spans == written
        assert bool(base) == (r.redacted != texts[r.doc_id])


def test_disguised_data_is_added_and_lookalikes_are_not(pages):
    model = personal_data.learn(pages)
    wanted = {"write to jane.doe (at) mail (dot) org please": "email:9:37", "call (212) 555-0199 now": "phone:5:19",
              "paid with 4111.1111.1111.1111 today": "card:10:29", "paid with 4111.1111.1111.1112 today": "",
              "on 2024-01-02 12:30:22 at home": "", "we sat at home.Then we left": "", "version 1.2.3": ""}
    found = personal_data.all_spans(list(wanted), model)
    assert [personal_data._written(spans) for _, spans in found] == list(wanted.values())


def test_every_text_and_span_teaches(spark):
    # Addresses and numbers are made up for this test.
    text = " ".join(f"user{i}@mail.example.com or 555 010 {1000 + i}" for i in range(120))
    found = Counter((kind, label) for kind, label, _ in personal_data.lessons(text))
    assert found["email", 1] >= 120 and found["phone", 0] == 120
    many = spark.range(30_000).selectExpr("id AS doc_id", "concat('call 555 010 ', 1000 + id % 9000) AS text")
    assert personal_data.all_lessons(many).count() == 30_000


def test_trees_learn_what_one_split_cannot():
    rng = np.random.default_rng(4)
    rows = rng.random((2000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.3)).astype(int)
    trees = personal_data.Trees(rows[:1500], labels[:1500])
    assert ((trees.score(rows[1500:]) > 0.5) == labels[1500:]).mean() > 0.95


def test_personal_data_of_no_rows(pages):
    assert personal_data.find(pages.limit(0)).collect() == []

"""Corpus operators against brute force, round trips and held-out texts, on invented odd rows.

The texts, insults included, are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carelake.llm import (
    byte_pairs,
    exact_copies,
    good_texts,
    languages,
    main_text,
    mixing,
    substrings,
    text_rules,
    toxicity,
)
from carelake.llm.tables import labelled_sample, sample
from carelake.llm.text_arrays import slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, key string, row int, n int"


def _texts(count=60, seed=4):
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    out = [" ".join(rng.choice(words) for _ in range(rng.randint(5, 160))) for _ in range(count)]
    edited = out[3].split()
    edited[len(edited) // 2] = "edited"
    return [*out, out[0], out[0].upper(), " ".join(edited), out[5] + " " + out[6], "", None, " \t\n",
            "one", "one two", "One two", "x " * 3000, "🙂 no break"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "aa" if i % 2 else None, "k", 1, 2) for i, t in enumerate(_texts())]
    rows += [rows[2], (None, rows[1][1], None, None, None, None)]  # a repeated row, a row without id
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("held", [substrings.HELD, 50])  # windows of one task all at once, and in many parts
def test_repeated_windows_match_brute_force(documents, held):
    got = {(r.doc_id, r.n_words): r for r in substrings.remove_repeats(documents.coalesce(1), 4, held=held).collect()}
    rows = sorted({(-1 if r.doc_id is None else r.doc_id, r.text or "") for r in documents.collect()})
    seen = set()
    for doc, text in rows:
        words = WORD.findall(text)
        gone = [False] * len(words)
        for at in range(len(words) - 3):
            window = tuple(words[at:at + 4])
            if window in seen:
                gone[at:at + 4] = [True] * 4
            seen.add(window)
        row = got[None if doc < 0 else doc, len(words)]
        kept = " ".join(w for w, g in zip(words, gone, strict=True) if not g)
        assert (row.n_removed, row.kept_sha256) == (sum(gone), hashlib.sha256(kept.encode()).hexdigest())


def test_a_common_word_does_not_gather_windows():
    rng = np.random.default_rng(6)
    vocabulary = rng.integers(0, 1 << 63, 5000, dtype=np.uint64)
    hashes = rng.choice(vocabulary, 200_000)
    hashes[::10] = vocabulary.min()  # every window has this word, whose hash is the smallest
    counts = np.unique(substrings._anchors(hashes, 20), return_counts=True)[1]
    assert counts.sum() == len(hashes) - 19 and counts.max() < 0.001 * len(hashes)


def test_windows_of_one_anchor_are_compared_across_batches(monkeypatch):
    monkeypatch.setattr(substrings, "GATHERED", 100)
    rows = np.zeros(900, substrings.PLACED)
    rows["doc"] = np.arange(900)
    rows["anchor"] = np.repeat([-5, 3, 8], [100, 700, 100])
    rows["high"] = rows["anchor"] + np.where(np.arange(900) % 350 == 149, 1000, 2000 + np.arange(900))
    batch, = substrings._runs(rows, True)
    found = substrings._compare(batch.slice(at, 40) for at in range(0, 900, 40))
    assert [doc for part in found for doc in part["doc"].to_pylist()] == [499]


def test_one_row_of_each_text_stays(documents):
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    rows = documents.collect()
    groups = Counter((r.text or "").translate(lower) for r in rows)
    found = exact_copies.exact_copies(documents).collect()
    assert len(found) == len(rows)
    assert sum(r.kept for r in found) == len(groups)
    assert sorted(r.group_size for r in found if r.kept) == sorted(groups.values())
    largest = {}
    for r in rows:
        key = hashlib.sha256((r.text or "").translate(lower).encode()).hexdigest()
        largest[key] = max(largest.get(key, -1), -1 if r.doc_id is None else r.doc_id)
    assert all(r.keep_id == largest[r.text_sha256] for r in found)
    left = exact_copies.drop_copies(documents)
    assert left.columns == documents.columns and left.count() == len(groups)


def test_byte_pairs_agree_with_a_reference_encoder_and_round_trip(spark, documents):
    tiktoken = pytest.importorskip("tiktoken")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    ranks = byte_pairs.read_ranks(spark)
    vocabulary = byte_pairs.Vocabulary(ranks.value)
    pattern = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
    encoder = tiktoken.Encoding("test", pat_str=pattern, special_tokens={}, mergeable_ranks={
        t: i for i, t in enumerate(vocabulary.tokens)})
    rng = random.Random(1)
    parts = ["'s", "'", "re", "ll", " ", "  ", "\n", "a", "É", "1", "²", "!", "漢", "🙂", "　", "​", "aaa"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    for part in slices(pa.array(texts)):
        ids, begin = vocabulary.encode(part)
        for row, (a, b) in enumerate(zip(begin[:-1], begin[1:], strict=True)):
            assert ids[a:b].tolist() == encoder.encode_ordinary(texts[part.first + row])
    encoded = byte_pairs.encode(documents, ranks, keep_ids=True)
    back = sorted(r.text for r in byte_pairs.decode(encoded, ranks).collect())
    assert back == sorted(r.text or "" for r in documents.collect())


def test_rule_counts_and_verdicts(spark):
    good = [" ".join(f"w{i}x{j}" for j in range(80 + i)) for i in range(40)]
    junk = [" ".join(f"W{i}#{j}$$%" for j in range(90 + i)) for i in range(20)]
    odd = [None, "", "short text", "a b c " * 40, "line one\nline one\n\nother"]
    rows = spark.createDataFrame(list(enumerate([*good, *junk, *odd])), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(60)] + [(2, None)], "doc_id long, quality int")
    found = {r.doc_id: r for r in text_rules.judge(rows, labels).collect()}
    assert all(found[i].kept for i in range(40)) and not any(found[i].kept for i in range(40, 65))
    assert (found[63].n_repeat_words, found[64].n_dup_lines, found[64].word_chars) == (120, 1, 19)
    assert text_rules.keep_good(rows, labels).count() == 40
    assert text_rules.judge(rows, labels.limit(0)).where("kept").count() == 60


def test_every_labelled_text_sets_the_quality_threshold(spark):
    # Made-up texts. The only bad ones are those whose ids come last in the order of a hash.
    ids = spark.range(21_000).withColumnRenamed("id", "doc_id")
    bad = [r.doc_id for r in ids.orderBy(F.xxhash64("doc_id").desc()).limit(5).collect()]
    is_bad = F.col("doc_id").isin(bad)
    word = F.transform(F.sequence(F.lit(1), F.lit(55)), lambda n: F.concat(
        F.when(is_bad, "#|#|").otherwise("w"), (n * 7919 + F.col("doc_id")).cast("string")))
    documents = ids.select("doc_id", F.array_join(word, " ").alias("text"))
    labels = ids.select("doc_id", F.when(is_bad, 0).otherwise(1).alias("quality"))
    dropped = text_rules.judge(documents, labels).where("not kept")
    assert {r.doc_id for r in dropped.collect()} >= set(bad)


def _labelled(spark, texts):
    return spark.createDataFrame([(i, t, label) for i, (t, label) in enumerate(texts)],
                                 "doc_id long, text string, label string")


def test_toxicity_finds_misspelled_insults():
    rng = random.Random(2)
    plain = ["".join(rng.choice("aeioubdgklmnprst") for _ in range(6)) for _ in range(300)]

    def text(insult=None):
        words = [rng.choice(plain) for _ in range(60)]
        return " ".join([*words[:30], *([insult] if insult else []), *words[30:]])

    texts = [text("blockheads" if i % 4 == 1 else "nincompoop") if i % 2 else text() for i in range(400)]
    model = toxicity.train([*texts, None, ""], np.array([i % 2 for i in range(400)] + [1, 0]))
    score = np.concatenate([model.score(p) for p in slices(pa.array(
        [text("blockhead"), text("blockheadz"), text("nincompoops"), text(), text(), "", None]))])
    assert (score[:3] >= 0.5).all() and (score[3:] < 0.5).all()


def test_a_phrase_weighs_the_same_wherever_it_starts():
    model = toxicity.Toxicity(np.random.default_rng(1).normal(0, 1, 1 << toxicity.BITS), 0.0)
    words = [f"word{i * i}" for i in range(41)]
    single, = (model.logits(p) for p in slices(pa.array(words)))
    texts = [words[a:b] for a in range(20) for b in (a + 2, a + 3, 41)]
    found, = (model.logits(p) for p in slices(pa.array([" ".join(t) for t in texts])))
    pairs = single[:-1] + single[1:]
    assert found == pytest.approx([pairs[a:b - 1].max() for a in range(20) for b in (a + 2, a + 3, 41)])


def test_languages_and_mixing(spark):
    rng = random.Random(3)
    stems = {"aa": ["tha", "ing", "ond"], "bb": ["sch", "ung", "ber"], "cc": ["ión", "que", "ado"]}
    texts = [(" ".join("".join(rng.choice(stems[k]) for _ in range(3)) for _ in range(40)), k)
             for k in ("aa", "aa", "aa", "bb", "cc") for _ in range(30)]
    rows = _labelled(spark, [*texts, (None, None), ("", None), ("12 34 🙂", "aa")])
    labels = rows.select("doc_id", "label").where("doc_id % 3 > 0")
    found = languages.predict_languages(rows, labels).join(rows, "doc_id").collect()
    assert all(r.lang_pred == r.label for r in found if r.doc_id < len(texts))
    assert all(r.lang_pred == "und" and r.score == 0 for r in found if r.doc_id >= len(texts))

    target = {"aa": 0.4, "bb": 0.4, "cc": 0.2}
    rates = mixing.document_rates(rows, labels, target).join(rows, "doc_id").groupBy("label").agg(
        F.sum(F.col("rate") * F.col("n_tokens")).alias("n")).where("label is not null").collect()
    total = sum(r.n for r in rates)
    assert {r.label: r.n / total for r in rates} == pytest.approx(target, abs=0.02)
    mixed = mixing.mix(rows, labels, target, least=1.0)
    assert mixed.columns == rows.columns
    assert mixed.select("doc_id").distinct().count() == rows.count()


def test_more_languages_than_bits_of_a_word():
    rng = random.Random(8)
    stems = {f"l{k:03}": ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(4)) for _ in range(6)]
             for k in range(150)}

    def text(language):
        return " ".join(rng.choice(stems[language]) + rng.choice(stems[language]) for _ in range(30))

    model = languages.learn([k for k in stems for _ in range(5)], [text(k) for k in stems for _ in range(5)])
    known = np.concatenate([model.known(p)[0] for p in slices(pa.array([text(k) for k in stems]))], axis=1)
    assert [model.names[i] for i in known.argmax(axis=0)] == list(stems)


def test_good_texts_are_learned_without_bad_ones(spark):
    good = [" ".join(f"w{i}x{j}" for j in range(60 + i)) for i in range(60)]
    junk = [" ".join(f"W{i}#{j}$$%" for j in range(60 + i)) for i in range(30)]
    rows = _labelled(spark, [(t, "") for t in [*good, *junk]]).drop("label")
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 90, 2)], "doc_id long, label int")
    found = {r.doc_id: r.predicted for r in good_texts.score_quality(rows, labels).collect()}
    assert np.mean([found[i] == (i < 60) for i in range(1, 90, 2)]) > 0.95


def test_large_samples_are_cut_in_each_task(spark, monkeypatch):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    drawn = []
    monkeypatch.setattr(good_texts, "sample", lambda *a: drawn.append(sample(*a)) or drawn[-1])
    good_texts.fit(rows, rows.select("doc_id", (F.col("doc_id") % 2).alias("label")))
    plans = [d._jdf.queryExecution().executedPlan().toString() for d in drawn]
    assert len(plans) == 2 and all("TakeOrderedAndProject" in p and "Window" not in p for p in plans)
    same = labelled_sample(rows, rows.select("doc_id", F.lit(1).alias("label")), 2000)
    assert [r.text for r in sample(rows, rows, 2000).collect()] == [r.text for r in same.collect()]


def test_main_text(spark):
    page = ("<html><head><title>T</title></head><body><nav><a>Menu one</a></nav><article><h1>A title</h1>"
            "<p>First <b>bold</b> words\n here &amp;lt; fine.</p><form>Your name</form>"
            "<div class='comments'><p>I disagree</p></div><p>Last part of it.</p></article>"
            "<footer>Terms and imprint</footer></body></html>")
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p>only <i>text")],
                                 "page_id long, url string, html string")
    found = {r.page_id: r for r in main_text.extract(rows).collect()}
    assert found[1].text == "A title\nFirst bold words here &lt; fine.\nLast part of it."
    assert (found[2].text, found[3].text, found[4].text) == ("", "", "only text")


def test_the_body_of_a_page_is_not_furniture():
    text = "Some words of the page. " * 10
    labelled = f"<body class='has-sidebar'>{'Skip to the text. ' * 9}<article><p>{text}</p></article></body>"
    plain = labelled.replace(" class='has-sidebar'", "")
    for scores in (main_text.learn_scores(pages) for pages in ([], [labelled] * 9, [plain] * 9)):
        for body in ("<body>", "<body class='has-sidebar'>", "<html id='menu'><body class='no-sidebar'>"):
            page = f"{body}<nav>Menu</nav><div class='text'><p>{text}</p></div><p>{text}</p><footer>Terms</footer>"
            assert main_text.main_text(page, scores) == f"{text.strip()}\n{text.strip()}"
            assert main_text.main_text(f"{body}<article>{text}</article>", scores) == text.strip()


def test_targets_that_no_rates_can_meet_are_reported(spark, caplog):
    rows = spark.range(40).select(F.col("id").alias("doc_id"), F.lit("the same words in each of them").alias("text"))
    labels = rows.select("doc_id", F.when(F.col("doc_id") % 2 == 0, "a").otherwise("b").alias("label"))
    mixing.document_rates(rows, labels, {"a": 0.5, "b": 0.5}).collect()
    assert "not met" not in caplog.text
    mixing.document_rates(rows, labels, {"a": 0.9, "b": 0.1}).collect()
    assert "target shares not met" in caplog.text


def test_pages_without_optional_end_tags_and_with_odd_attributes():
    scores = main_text.learn_scores([])
    text = "Some words of the page."
    for page, want in {
        f"<article><p class='share'>Share this<p>{text}</article>": text,
        f"<article><ul><li class='ad'>Buy now<li>{text}<li>{text}</ul><p>{text}</article>": "\n".join([text] * 3),
        f"<article><table><tr><td class=promo>Offer<td>{text}<tr><td>{text}</table></article>": f"{text}\n{text}",
        f"<article><dl><dt class='ad'>Buy<dd>{text}</dl></article>": text,
        f"<article><ul><li><ul><li>{text}</li></ul>{text}</li></ul></article>": f"{text}\n{text}",
        f"<article><p class='notice-board-history'>{text}</p></article>": text,
        f"<article><p class='site-notice top'>Closed today</p><p>{text}</article>": text,
        f"<article><p title=it's>{text}</p><p title='a > b' data-id=share>{text}</article>": f"{text}\n{text}",
        f"<article><div class='has-sidebar'>{text}</div><div id='left-sidebar'>Links</div></article>": text,
        "": "", "<p": "<p", "<article>" + "<p>word " * 50_000: "\n".join(["word"] * 50_000),
    }.items():
        assert main_text.main_text(page, scores) == want, page[:200]
    assert main_text.main_text("<a b=" * 20_000, scores)  # a very long run of broken tags ends


def test_best_stretch_equals_a_search_of_all_stretches():
    rng = random.Random(3)
    for _ in range(300):
        gains = [rng.choice([-4, -2, -1, 0, 1, 2, 5]) for _ in range(rng.randint(0, 12))]
        first, end = main_text.best_stretch(gains)
        assert sum(gains[first:end]) == max(sum(gains[i:j]) for i in range(len(gains) + 1)
                                            for j in range(i, len(gains) + 1))


def test_an_empty_table_of_pages(spark):
    assert main_text.extract(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def test_rare_labelled_pages_are_all_found(spark):
    html = F.when(F.col("id") % 1000 == 7, F.concat(F.lit("<article>"), "id")).otherwise("<p>text")
    pages = spark.range(20_000).select(F.col("id").alias("page_id"), html.alias("html"))
    found = {r.html for r in main_text.labelled_pages(pages.union(pages)).collect()}
    assert found == {f"<article>{i}" for i in range(7, 20_000, 1000)}
    assert main_text.labelled_pages(pages, 5).count() == 5


def test_patterned_words_and_new_letters_encode_as_the_library_does():
    import base64

    import tiktoken

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        lines = file.read()
    vocabulary = byte_pairs.Vocabulary(lines)
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines())}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    one, two = "a", "b"
    while len(one) < 1024:  # polynomial hashes modulo a power of two can't tell these words apart
        one, two = one + two, two + one
    rng = random.Random(7)
    texts = [one, two, *("".join(chr(rng.choice([rng.randrange(0x20, 0xD800), rng.randrange(0x10000, 0x33000)]))
                                 if rng.random() < 0.6 else rng.choice(" a'1\n") for _ in range(14)) for _ in range(20_000))]
    for part in slices(pa.array(texts, pa.string())):
        ids, begin = vocabulary.encode(part)
        for i in range(len(part)):
            assert ids[begin[i]:begin[i + 1]].tolist() == library.encode_ordinary(texts[part.first + i])


def test_a_text_reads_the_same_beside_any_other():
    texts = {"es": "hola que tal estamos hoy en la casa", "en": "hello how are the things in this house",
             "de": "hallo wie geht es euch heute im haus", "fr": "salut comment allez vous dans la maison"}
    names = [n for n in texts for _ in range(20)]
    rng = random.Random(2)
    learned = [" ".join(rng.sample(texts[n].split(), 6)) for n in names]
    model, domains = languages.learn(names, learned), mixing.DomainClassifier(names, learned)
    for text in ("hola", "in", "", "x"):
        rows = [x for other in texts.values() for x in (text, other)]
        part = next(slices(pa.array(rows, pa.string())))
        assert len({tuple(x) for x in model.known(part)[0].T[::2]}) == 1
        assert len({tuple(x) for x in domains.posterior(part)[::2]}) == 1


def test_repeated_rows_are_mixed_by_their_rate(spark):
    rows = [(1, "hola que tal", "es")] * 400 + [(i, "hello how are the things in this house", "en") for i in range(2, 900)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(5)
    labels = documents.select("doc_id", F.col("lang").alias("label")).distinct()
    rates = {r.rate for r in mixing.document_rates(documents, labels).where("doc_id = 1").collect()}
    assert len(rates) == 1
    copies = mixing.mix(documents, labels, least=0.0).where("doc_id = 1").count()
    assert copies / 400 in (int(min(rates)), int(min(rates)) + 1)

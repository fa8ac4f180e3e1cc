"""Find and redact personal data: exact formats first, then disguised ones by boosted trees.

Four kinds are found by their exact format: e-mail addresses, IPv4 addresses, payment card numbers that
pass the Luhn check, and international phone numbers. These always count.

People also write such data otherwise ("jane (at) mail dot org", "(212) 555-0100"). Generous generators
propose spans that may be such, overlapping ones too. For each kind, gradient-boosted trees judge a span by
its format and by what surrounds it. They learn from all texts: exact spans, rewritten in the ways people
disguise them, are what to look for. Proposals that no exact format covers are what to leave alone, and so
are harmless look-alikes such as card numbers with a wrong digit. A threshold for each kind, set on texts kept out of training, lets through hardly any of the latter. Of
overlapping proposals the likeliest stays.

Defined cases: a NULL or empty text has no spans. Positions count code points, ends are exclusive.
Repeated rows get equal spans. Without exact spans of a kind to learn from, no others of it are added.
Long texts are read whole; each pattern passes over a text once.
"""

from __future__ import annotations

import hashlib
import pickle
import random
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.tables import written

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

# Exact formats. A search for digits starts at the first digit of a run only, which finds the same.
HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
ADDRESS = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Generators: whatever looks like a kind of data at first sight.
AT = r"(?:\s?[(\[]\s?(?:at|@)\s?[)\]]\s?|\s(?:at|AT|@)\s|@)"
DOT = r"(?:\s?[(\[]\s?(?:dot|\.)\s?[)\]]\s?|\s(?:dot|DOT)\s|\.)"
PROPOSALS = {
    "email": re.compile(rf"{AT}[A-Za-z0-9-]+(?:{DOT}[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]{1,3}(?:(?:\s?[(\[](?:dot|\.)[)\]]\s?|[ .,_-])[0-9]{1,3}){3}"),
    "card": re.compile(r"[0-9]{4}(?:[ ./_-]{0,2}[0-9]{2,6}){2,3}[0-9]{0,3}"),
    "phone": re.compile(r"(?:(?:\+|00)?[0-9]{1,3}[ ./-]?)?\(?[0-9]{3}\)?[ ./-]{0,2}[0-9]{3}[ ./-]?[0-9]{4}"),
}
MARKS = re.compile(r"[0-9@]|[(\[]at| dot ")

AROUND = 40  # characters on either side that a span is judged by
LESSONS = 10_000  # lessons of one text that a task holds at a time
PART_ROWS = 50_000  # lessons that one set of trees learns from, about
PARTS = 64  # sets of trees at most; beyond that each learns from more
STEPS = 1000  # log odds are told apart to this part of one when a threshold is set
FALSE_SHARE = 0.001  # of the proposals to leave alone that may pass a threshold


def luhn(text: str) -> bool:
    digits = [int(c) for c in reversed(text) if "0" <= c <= "9"]
    return (sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """Addresses from left to right. Each at sign before a host is extended to its left, no further than
    the address or at sign before it."""
    floor = 0
    for host in HOST.finditer(text) if "@" in text else ():
        before = text[floor:host.start()]
        start = floor + len(before.rstrip(LOCAL))
        floor = host.start() + 1
        if start < host.start():
            yield start, host.end()
            floor = host.end()


def exact_spans(text: str) -> dict[str, list[Span]]:
    """Spans of every kind in its exact format, each kind by itself."""
    found: dict[str, list[Span]] = {"email": list(emails(text)), "ip": [], "card": [], "phone": []}
    for m in ADDRESS.finditer(text):
        if all(int(part[-4:]) <= 255 and not part[:-3].strip("0") for part in m.group().split(".")):
            found["ip"].append(m.span())
    for m in DIGITS.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m.group().replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found["card"].append(m.span())
    for m in PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum("0" <= c <= "9" for c in m.group()) <= 15:
            found["phone"].append(m.span())
    return found


def proposals(text: str) -> Iterator[tuple[str, Span]]:
    """Spans that may be personal data; those of different kinds overlap."""
    for kind, pattern in PROPOSALS.items():
        floor = 0
        for m in pattern.finditer(text):
            start = m.start()
            if kind == "email":
                before = text[max(floor, start - 64):start]
                start -= len(before) - len(before.rstrip(LOCAL))
                if start == m.start():
                    continue
            floor = m.end()
            if kind != "card" or sum("0" <= c <= "9" for c in m.group()) >= 13:
                yield kind, (start, m.end())


def features(text: str, span: Span) -> list[float]:
    """Format of a span and what surrounds it."""
    own, before = text[span[0]:span[1]], text[max(0, span[0] - AROUND):span[0]]
    after = text[span[1]:span[1] + AROUND]
    groups = re.findall(r"[0-9]+", own)
    digits = "".join(groups)
    rest = re.sub(r"[A-Za-z0-9]+", "", own)
    return [len(own), len(digits), len(groups), max(map(len, groups), default=0), min(map(len, groups), default=0),
            luhn(digits), all(int(g[:4]) <= 255 for g in groups), len(rest), len(set(rest)), own[:1] in "+(",
            any(c in own for c in "()[]"), " " in own, own.count("."), sum(map(str.isalpha, own)),
            "@" in own, before[-1:].isalnum(), after[:1].isalnum(), before[-1:] in "=:\"'#", before[-1:] in ".-_/",
            after[:1] in "-_/", sum(map(str.isdigit, before)), sum(map(str.isdigit, after)),
            sum(map(str.isalpha, before)), sum(map(str.isalpha, after))]


def disguises(kind: str, own: str) -> Iterator[str]:
    """Other ways to write a span of exact format."""
    digits = re.sub(r"[^0-9]", "", own)
    if kind == "email":
        for at, dot in ((" (at) ", " (dot) "), (" [at] ", "."), (" at ", " dot "), ("(at)", ".")):
            name, host = own.split("@")
            yield name + at + host.replace(".", dot)
    elif kind == "ip":
        for dot in ("[.]", " [dot] ", "(.)"):
            yield own.replace(".", dot)
    elif kind == "card":
        groups = [digits[i:i + 4] for i in range(0, len(digits), 4)]
        yield from (mark.join(groups) for mark in (".", "/", "_", "  "))
    elif len(digits) == 11:
        area, first, last = digits[-10:-7], digits[-7:-4], digits[-4:]
        yield from (f"({area}) {first}-{last}", f"{area}-{first}-{last}", f"{area}.{first}.{last}",
                    f"00{digits[:-10]} {area} {first} {last}", f"{digits[:-10]}-{area}-{first}-{last}")


def lookalikes(kind: str, own: str, around: list[str], rng: random.Random) -> Iterator[str]:
    """Harmless text that a generator would propose: wrong digits, lists of numbers, a missing space."""
    digits = re.sub(r"[^0-9]", "", own)
    if kind == "email" and len(around) > 2:
        a, b, c = rng.sample(around, 3)
        yield from (f"{a} at {b}.{c}", f"{a} at {b}.{c.title()}", f"{a} @ {b}.{c}")
    elif kind == "ip":
        parts = own.split(".")
        yield from (" ".join(parts), ",".join(parts), "-".join(parts), "[.]".join([*parts[:3], str(int(parts[3]) % 700 + 300)]))
    elif kind == "card":
        wrong = digits[:-1] + str((int(digits[-1]) + rng.randint(1, 9)) % 10)
        groups = [wrong[i:i + 4] for i in range(0, len(wrong), 4)]
        yield from (mark.join(groups) for mark in ("", ".", "/", "_", "  "))
    elif kind == "phone":
        yield from (digits[-10:], digits, f"{digits[-10:-5]}{digits[-5:]}{rng.randint(10, 99)}")


def overlaps(span: Span, others: list[Span]) -> bool:
    return any(span[0] < b and a < span[1] for a, b in others)


def lessons(text: str) -> Iterator[tuple[str, int, list[float]]]:
    """Kind, label and features of what a text has to teach."""
    exact = exact_spans(text)
    starts, ends = (sorted(s[side] for spans in exact.values() for s in spans) for side in (0, 1))
    rng = random.Random(len(text))
    found = [(kind, span) for kind, span in proposals(text)
             if bisect_left(starts, span[1]) == bisect_right(ends, span[0])]  # overlaps no exact span
    for kind, span in rng.sample(found, len(found)):
        yield kind, 0, features(text, span)
    found = [(kind, span) for kind in KINDS for span in exact[kind]]
    for kind, (start, end) in rng.sample(found, len(found)):
        before, after = text[max(0, start - 2 * AROUND):start], text[end:end + 2 * AROUND]
        around = re.findall(r"[^\W\d_]+", before + " " + after)
        made = [(1, own) for own in disguises(kind, text[start:end])]
        made += [(0, own) for own in lookalikes(kind, text[start:end], around, rng)]
        for label, own in made:
            other = before + own + after
            place = (len(before), len(before) + len(own))
            for kind_, span in proposals(other):
                if kind_ == kind and overlaps(span, [place]):
                    yield kind, label, features(other, span)


class Trees:
    """Gradient-boosted trees of depth three for a yes-or-no question, on binned features."""

    ROUNDS, DEPTH, RATE, BINS = 40, 3, 0.3, 32

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        steps = np.linspace(0, 1, self.BINS + 1)[1:-1]
        self.cuts = [np.unique(np.quantile(column, steps)) for column in rows.T]
        share = np.clip(labels.mean(), 0.01, 0.99)
        self.start = float(np.log(share / (1 - share)))
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        bins, score = self._bins(rows), np.full(len(rows), self.start)
        for _ in range(self.ROUNDS):
            chance = 1 / (1 + np.exp(-score))
            tree, leaf = self._grow(bins, labels - chance, chance * (1 - chance))
            self.trees.append(tree)
            score += tree[2][leaf]

    def _bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, x, "left") for c, x in zip(self.cuts, rows.T, strict=True)], axis=1)

    def _grow(self, bins: np.ndarray, slope: np.ndarray, curve: np.ndarray):
        """Feature and cut of each inner node, value of each leaf; and the leaf of each row."""
        inner = 2 ** self.DEPTH - 1
        feature, cut = np.zeros(inner, int), np.full(inner, self.BINS)
        node = np.zeros(len(bins), int)
        width = bins.shape[1] * self.BINS
        for depth in range(self.DEPTH):
            first, many = 2 ** depth - 1, 2 ** depth
            cell = (node - first)[:, None] * width + np.arange(bins.shape[1]) * self.BINS + bins
            sums = [np.bincount(cell.ravel(), np.repeat(x, bins.shape[1]), many * width)
                    .reshape(many, -1, self.BINS).cumsum(axis=2) for x in (slope, curve)]
            all_slope, all_curve = (x[:, :, -1:] for x in sums)
            gain = (sums[0] ** 2 / (sums[1] + 1) + (all_slope - sums[0]) ** 2 / (all_curve - sums[1] + 1)
                    - all_slope ** 2 / (all_curve + 1)).reshape(many, -1)
            best = gain.argmax(axis=1)
            split = gain[np.arange(many), best] > 1e-9
            feature[first:first + many] = best // self.BINS
            cut[first:first + many] = np.where(split, best % self.BINS, self.BINS)
            node = 2 * node + 1 + (bins[np.arange(len(bins)), feature[node]] > cut[node])
        leaf = node - inner
        value = self.RATE * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + 1)
        return (feature, cut, value), leaf

    def score(self, rows: np.ndarray) -> np.ndarray:
        bins, total = self._bins(rows), np.full(len(rows), self.start)
        for feature, cut, value in self.trees:
            node = np.zeros(len(rows), int)
            for _ in range(self.DEPTH):
                node = 2 * node + 1 + (bins[np.arange(len(rows)), feature[node]] > cut[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


class Committee:
    """Several sets of trees, each learned from rows of its own; their mean is the score."""

    def __init__(self, members: list[Trees]):
        self.members = members

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.mean([trees.score(rows) for trees in self.members], axis=0)


def all_lessons(documents: DataFrame) -> DataFrame:
    """``kind, label, features, held, place`` of everything that the texts have to teach, one row each.

    A third of the texts, by a hash of their row, is ``held`` back from training. ``place`` numbers the rows
    from that hash on, which deals them out evenly.
    """
    def teach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, drawn in zip(batch["text"], batch["drawn"].to_pylist(), strict=True):
                found, place = lessons(text.as_py()), drawn // 3
                while some := list(islice(found, LESSONS)):
                    kinds, labels, rows = zip(*some, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(kinds), pa.array(labels, pa.int32()), pa.array(list(np.array(rows, float))),
                         pa.array([drawn % 3 == 0] * len(some)), pa.array(range(place, place + len(some)), pa.int64())],
                        ["kind", "label", "features", "held", "place"])
                    place += len(some)

    marked = documents.select("doc_id", "text").where(F.col("text").rlike(MARKS.pattern))
    return (marked.select("text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)).alias("drawn"))
            .mapInArrow(teach, "kind string, label int, features array<double>, held boolean, place long"))


def train(rows: pd.DataFrame) -> pd.DataFrame:
    """Trees from one part of the lessons of one kind."""
    table, labels = np.array(rows["features"].tolist()), rows["label"].to_numpy()
    order = np.lexsort((*table.T, labels))  # sums don't depend on the order of rows
    return pd.DataFrame({"kind": rows["kind"].iloc[:1], "part": rows["part"].iloc[:1],
                         "trees": [pickle.dumps(Trees(table[order], labels[order]))]})


def learn(documents: DataFrame) -> dict[str, tuple[Committee, float]]:
    """Trees and threshold of each kind that has both labels, learned from all texts.

    Lessons are dealt out into parts of about ``PART_ROWS``; each part grows trees, side by side.
    """
    taught = written(all_lessons(documents), "lessons")
    fit = taught.where("not held")
    sizes = {r.kind: max(1, min(PARTS, round(r.n / PART_ROWS))) for r in fit.groupBy("kind").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("label").alias("labels")).where("labels = 2").collect()}
    if not sizes:
        return {}
    parts = F.create_map(*[F.lit(x) for item in sizes.items() for x in item])[F.col("kind")]
    grown = (fit.where(parts.isNotNull()).withColumn("part", F.pmod("place", parts))
             .select("kind", "part", "label", "features").groupBy("kind", "part")
             .applyInPandas(train, "kind string, part long, trees binary").collect())
    committees = {kind: Committee([pickle.loads(r.trees) for r in sorted(grown, key=lambda r: r.part) if r.kind == kind])
                  for kind in KINDS if kind in sizes}

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = batch["kind"].to_numpy(zero_copy_only=False)
            rows = batch["features"].flatten().to_numpy().reshape(len(kinds), -1)
            scores = np.zeros(len(kinds))
            for kind in set(kinds):
                scores[kinds == kind] = committees[kind].score(rows[kinds == kind])
            scores = np.clip(scores, 2.0 ** -53, 1 - 2.0 ** -53)  # finite log odds
            steps = np.maximum(np.ceil(np.log(scores / (1 - scores)) * STEPS), 0).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch["kind"], pa.array(steps)], ["kind", "step"])

    # Kept-out rows alone may be too few to show a small share of errors; those of training count too.
    wrong = (taught.where(parts.isNotNull() & (F.col("label") == 0)).select("kind", "features")
             .mapInArrow(judge, "kind string, step long")
             .groupBy("kind", "step").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("step")).toPandas())
    model = {}
    for kind, committee in committees.items():
        own = wrong[wrong["kind"] == kind]
        passing = own["n"].cumsum().to_numpy()
        at = own["step"].iloc[np.searchsorted(passing, int(FALSE_SHARE * passing[-1]), "right")]
        model[kind] = committee, float(1 / (1 + np.exp(-at / STEPS)))
    return model


def all_spans(texts: list[str], model: dict[str, tuple[Committee, float]]) -> list[tuple[list, list]]:
    """Exact and all spans of each text as ``(start, number of the kind, end)``, in order."""
    exact, rows, places = [], {kind: [] for kind in model}, {kind: [] for kind in model}
    for number, text in enumerate(texts):
        marked = bool(MARKS.search(text))
        spans = exact_spans(text) if marked else {}
        exact.append(sorted((a, KINDS.index(kind), b) for kind, own in spans.items() for a, b in own))
        for kind, span in proposals(text) if marked and model else ():
            if kind in model:
                rows[kind].append(features(text, span))
                places[kind].append((number, span))
    added: list[list] = [[] for _ in texts]
    for kind, (trees, threshold) in model.items():
        scores = trees.score(np.array(rows[kind])) if rows[kind] else []
        for (number, (a, b)), score in zip(places[kind], scores, strict=True):
            if score > threshold:
                added[number].append((-score, a, KINDS.index(kind), b))
    out = []
    for base, more in zip(exact, added, strict=True):
        taken = [(a, b) for a, _, b in base]
        spans = list(base)
        for _, a, kind, b in sorted(more):
            if not overlaps((a, b), taken):
                taken.append((a, b))
                spans.append((a, kind, b))
        out.append((base, sorted(spans)))
    return out


def _written(spans: list) -> str:
    return ",".join(f"{KINDS[kind]}:{a}:{b}" for a, kind, b in spans)


def redacted(text: str, spans: list) -> str:
    """``text`` with the name of its kind in place of each span; of overlapping spans, the first one's."""
    parts, at = [], 0
    for a, kind, b in spans:
        if a >= at:
            parts += [text[at:a], f"[{KINDS[kind].upper()}]"]
        at = max(at, b)
    return "".join([*parts, text[at:]])


def find(documents: DataFrame, keep_text: bool = False) -> DataFrame:
    """Per document: ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``.

    The counts and ``base_sha256`` are of the spans in exact format; ``spans`` lists all as
    ``kind:start:end``, joined by commas. With ``keep_text``, ``redacted`` is the text without them.
    """
    model = documents.sparkSession.sparkContext.broadcast(learn(documents))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].fill_null("").to_pylist()
            found = all_spans(texts, model.value)
            columns = [batch["doc_id"]]
            columns += [pa.array([sum(k == kind for _, k, _ in base) for base, _ in found], pa.int64())
                        for kind in range(len(KINDS))]
            columns += [pa.array([hashlib.sha256(_written(base).encode()).hexdigest() for base, _ in found], pa.string()),
                        pa.array([_written(spans) for _, spans in found], pa.string())]
            names = ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"]
            if keep_text:
                columns.append(pa.array([redacted(t, spans) for t, (_, spans) in zip(texts, found, strict=True)], pa.string()))
                names.append("redacted")
            yield pa.RecordBatch.from_arrays(columns, names)

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = ", ".join([f"doc_id {id_type}", *(f"n_{k} long" for k in KINDS), "base_sha256 string, spans string"])
    return documents.select("doc_id", "text").mapInArrow(mark, schema + ", redacted string" * keep_text)

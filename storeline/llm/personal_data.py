"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Patterns find the usual spellings.  A semi-Markov conditional random field
finds others, such as ``name [at] host.com`` or a phone number without its
country code: it scores whole spans of up to four words, not single words, and
dynamic programming chooses the best division of a passage into spans and
their kinds together.  It learns from spans that the patterns find in a
bounded sample of the documents, respelled in other ways, and from near misses
such as numbers with a wrong check digit.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm.tables import pass_few_texts, read

KINDS = ("email", "ip", "card", "phone")
#: Passages that the model learns from, and times it goes over them.
SAMPLE = 1500
EPOCHS = 4
#: Words in a span, and words around a sign of personal data that are looked at with it.
LONGEST = 4
AROUND = 2
OTHER = len(KINDS)

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_AT = re.compile(r"@|[\[(](?:at|AT)[\])]")
_SIGN = re.compile(r"[0-9@]|[\[(](?:at|AT)[\])]")
_WORD = re.compile(r"\S+")

Span = tuple[int, int, int]  # kind, start, end


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def digits_of(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def is_card(text: str) -> bool:
    return 13 <= len(d := digits_of(text)) <= 19 and passes_luhn(d)


def pattern_spans(text: str) -> list[Span]:
    """Spans of the usual spellings, by kind and start.  Times grow in proportion to the text."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            found.append((0, start, free := domain.end()))
        at = text.find("@", max(at + 1, free))
    if _DIGIT.search(text):
        found += [(1, *m.span()) for m in _IP.finditer(text) if is_ip(m[0])]
        found += [(2, *m.span()) for m in _CARD.finditer(text) if is_card(m[0])]
        found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return found


def passages(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of words, as (start, end), around digits and at-signs."""
    run: list[tuple[int, int]] = []
    before: list[tuple[int, int]] = []
    left = reached = 0
    for sign in _SIGN.finditer(text):
        if sign.start() < reached:
            continue
        start = sign.start()
        while start > reached and not text[start - 1].isspace():
            start -= 1
        if run and len(gap := [m.span() for m in _WORD.finditer(text, reached, start)] if start - reached < 200 else [(0, 0)] * 99) <= 2 * AROUND:
            run += gap
        else:
            if run:
                yield run + [m.span() for _, m in zip(range(AROUND), _WORD.finditer(text, reached, reached + 200))]
            left = max(reached, start - 60)
            before = [m.span() for m in _WORD.finditer(text, left, start)][-AROUND:]
            run = [x for x in before if x[0] > left or left == 0 or text[left - 1].isspace()]
        word = _WORD.match(text, start)
        run.append(word.span())
        reached = word.end()
    if run:
        yield run + [m.span() for _, m in zip(range(AROUND), _WORD.finditer(text, reached, reached + 200))]


def candidates(text: str, words: list[tuple[int, int]]) -> Iterator[tuple[int, int, int, int, list[str]]]:
    """(first word, last word, start, end, features) of the spans that may be personal data: those with an at-sign or seven digits."""
    for i, (a, end) in enumerate(words):
        while a < end and text[a] in "\"'<[{=:,;":
            a += 1
        for j in range(i, min(i + LONGEST, len(words))):
            b = words[j][1]
            while b > a and text[b - 1] in ".,;:!?\"'>]})":
                b -= 1
            if not 5 <= b - a <= 80:
                continue
            span = text[a:b]
            digits, at = digits_of(span), _AT.search(span)
            if len(digits) < 7 and not at:
                continue
            shape = re.sub("[0-9]+", "9", re.sub(r"[^\W\d_]+", "a", span))
            previous = text[slice(*words[i - 1])].lower() if i else ""
            yield i, j, a, b, [
                "any", f"shape {re.sub('(?:[.]?a|[.]?9)*[.]?(?:a|9)@', 'a@', shape)}", f"signs {''.join(sorted(set(re.sub('[a9]', '', shape))))}", f"digits {min(len(digits), 20)}",
                f"letters {'a' in shape} at {bool(at)}", f"card {is_card(span)} letters {'a' in shape}", f"ip {bool(_IP.fullmatch(span)) and is_ip(span)}", f"words {j - i + 1} at {bool(at)}",
                f"ends {shape[0]}{shape[-1]}", f"before {previous}",
            ]


def log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


class SpanModel:
    """A semi-Markov conditional random field: weights of a span's features for each kind, and of each kind after another."""

    def __init__(self) -> None:
        self.weights: dict[str, list[float]] = {}
        self.follows = [[0.0] * (OTHER + 1) for _ in range(OTHER + 1)]

    def lattice(self, n: int, spans: list) -> list[list[tuple[int, int, float, int]]]:
        """Per last word: (first word, kind, score, candidate) of each segment that may end there."""
        ending: list[list[tuple[int, int, float, int]]] = [[(i, OTHER, 0.0, -1)] for i in range(n)]
        for c, (i, j, _, _, features) in enumerate(spans):
            known = [w for f in features if (w := self.weights.get(f))]
            ending[j] += [(i, kind, sum(w[kind] for w in known), c) for kind in range(OTHER)]
        return ending

    def best(self, n: int, spans: list) -> list[Span]:
        """The spans of the best division of n words."""
        score = [[-math.inf] * OTHER + [0.0]] + [[-math.inf] * (OTHER + 1) for _ in range(n)]
        came: list[list] = [[None] * (OTHER + 1) for _ in range(n + 1)]
        for j, segments in enumerate(self.lattice(n, spans)):
            for i, kind, own, c in segments:
                for last in range(OTHER + 1):
                    if (s := score[i][last] + self.follows[last][kind] + own) > score[j + 1][kind]:
                        score[j + 1][kind], came[j + 1][kind] = s, (i, last, c)
        at, kind, found = n, max(range(OTHER + 1), key=score[n].__getitem__), []
        while at:
            at, last, c = came[at][kind]
            if c >= 0:
                found.append((kind, spans[c][2], spans[c][3]))
            kind = last
        return found

    def learn(self, n: int, spans: list, gold: dict[int, int], rate: float) -> None:
        """One step towards the division in which candidate c has kind gold[c]."""
        lattice, kinds = self.lattice(n, spans), range(OTHER + 1)
        forward = [[-1e9] * OTHER + [0.0]]
        for segments in lattice:
            ways: list[list[float]] = [[-1e9] for _ in kinds]
            for i, kind, own, _ in segments:
                ways[kind] += [forward[i][last] + self.follows[last][kind] + own for last in kinds]
            forward.append([log_sum(w) for w in ways])
        backward = [[-1e9] * (OTHER + 1) for _ in range(n)] + [[0.0] * (OTHER + 1)]
        total = log_sum(forward[n])
        steps: list[tuple[int, int, int, float]] = []
        for j in range(n - 1, -1, -1):
            for i, kind, own, c in lattice[j]:
                for last in kinds:
                    way = self.follows[last][kind] + own + backward[j + 1][kind]
                    backward[i][last] = log_sum([backward[i][last], way])
                    steps.append((last, kind, c, math.exp(min(0.0, forward[i][last] + way - total))))
        for last, kind, c, chance in steps:
            self.follows[last][kind] -= rate * chance
            if c >= 0:
                for f in spans[c][4]:
                    self.weights.setdefault(f, [0.0] * OTHER)[kind] -= rate * chance
        at, last = 0, OTHER
        starts = {spans[c][0]: c for c in gold}
        while at < n:
            c = starts.get(at, -1)
            kind = gold[c] if c >= 0 else OTHER
            self.follows[last][kind] += rate
            for f in spans[c][4] if c >= 0 else []:
                self.weights.setdefault(f, [0.0] * OTHER)[kind] += rate
            at, last = spans[c][1] + 1 if c >= 0 else at + 1, kind


def respelled(kind: int, span: str) -> list[tuple[str, bool]]:
    """Other spellings of a span, and near misses: (text, whether it is still personal data)."""
    digits = digits_of(span)
    if kind == 0:
        name, _, place = span.partition("@")
        return [(f"{name} [at] {place}", True), (f"{name}(at){place}", True), (f"{name} (at) {place}", True), (f"{name}@", False)]
    if kind == 1:
        return [(span.replace(".", ".9", 1) + "77", False)]
    if kind == 2:
        wrong = digits[:-1] + str((int(digits[-1]) + 3) % 10)
        return [(wrong, False), (".".join(digits[i : i + 4] for i in range(0, len(digits), 4)), True), (digits[:11], False)]
    a, b, c = digits[-10:-7], digits[-7:-4], digits[-4:]
    return [(f"({a}) {b}-{c}", True), (f"{a}-{b}-{c}", True), (f"{a}.{b}.{c}", True), (f"{b}{c}", False)] if len(digits) >= 10 else []


def trained(examples: list[str]) -> SpanModel:
    """A model that has learnt from passages of text, with their pattern spans as the truth."""
    cases = []
    for text in examples:
        spans = pattern_spans(text)
        cases.append((text, spans))
        if len(spans) == 1:
            (kind, a, b), = spans
            for other, still in respelled(kind, text[a:b]):
                cases.append((text[:a] + other + text[b:], [(kind, a, a + len(other))] if still else []))
    model, ready = SpanModel(), []
    for text, truth in cases:
        words = [m.span() for m in _WORD.finditer(text)]
        spans = list(candidates(text, words))
        places = {(a, b): c for c, (_, _, a, b, _) in enumerate(spans)}
        if all((a, b) in places for _, a, b in truth) and len({a for _, a, _ in truth}) == len(truth):
            ready.append((len(words), spans, {places[a, b]: kind for kind, a, b in truth}))
    for epoch in range(EPOCHS):
        for n, spans, gold in ready:
            model.learn(n, spans, gold, 0.3 / (1 + epoch))
    return model


def fitted(docs: DataFrame) -> SpanModel:
    """A model from a sample of the passages in ``docs`` (text): the first 1,500 different ones in the order of a hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {}
            for text in batch.column(0):
                text = text.as_py() or ""
                for words in passages(text):
                    if words[-1][1] - words[0][0] <= 400:
                        part = text[words[0][0] : words[-1][1]]
                        found[hashlib.md5(part.encode()).hexdigest()] = part
            first = sorted(found)[:SAMPLE]
            yield pa.record_batch([pa.array(first, pa.string()), pa.array([found[k] for k in first], pa.string())], ["place", "passage"])

    pass_few_texts(docs.sparkSession)
    sample = docs.select("text").mapInArrow(run, "place string, passage string").distinct().orderBy("place").limit(SAMPLE)
    return trained([r.passage for r in sample.collect()])


def all_spans(text: str, model: SpanModel) -> tuple[list[Span], list[Span]]:
    """The pattern spans, and these with the model's further spans that overlap none of them, by kind and start."""
    base, more = pattern_spans(text), []
    starts = sorted(a for _, a, _ in base)
    ends = list(accumulate((b for _, _, b in sorted(base, key=lambda s: s[1])), max))  # where the spans that start up to here end
    free = lambda a, b: not (before := bisect_left(starts, b)) or ends[before - 1] <= a
    for words in passages(text):
        spans = list(candidates(text, words))
        if spans:
            more += [s for s in model.best(len(words), spans) if free(s[1], s[2])]
    return base, sorted(base + more)


def listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{a}:{b}" for kind, a, b in spans)


def found_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` (doc_id, text) -> doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans.

    ``spans`` lists kind:start:end in code points, ends exclusive, of all
    spans.  The numbers count pattern spans only, and ``base_sha256`` is the
    digest of their list, so neither depends on what the model learnt.  A null
    text counts as empty and has no spans.  Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, lists = [[] for _ in KINDS], [], []
            for text in batch.column(1):
                base, spans = all_spans(text.as_py() or "", model)
                for kind, n in enumerate(counts):
                    n.append(sum(s[0] == kind for s in base))
                digests.append(hashlib.sha256(listed(base).encode()).hexdigest())
                lists.append(listed(spans))
            yield pa.record_batch(
                [batch.column(0), *(pa.array(n, pa.int64()) for n in counts), pa.array(digests, pa.string()), pa.array(lists, pa.string())],
                ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def masked(text: str, model: SpanModel) -> str:
    """The text with each span replaced by its kind in brackets; where spans overlap, one mark covers both."""
    out, reached = [], 0
    for a, b, kind in sorted((a, b, kind) for kind, a, b in all_spans(text, model)[1]):
        if a >= reached:
            out += [text[reached:a], f"[{KINDS[kind]}]"]
        reached = max(reached, b)
    return "".join(out) + text[reached:]


def without_personal_data(text: Column, model: SpanModel) -> Column:
    """The column with all personal data masked; null stays null."""

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else masked(t, model))

    return mask(text)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    docs = read(spark, root, "documents")
    return found_spans(docs, fitted(docs))

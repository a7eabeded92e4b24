"""Personal data found by patterns and by a semi-Markov conditional random field.

Patterns give the certain spans.  What they leave is searched for spans written
in another way: stretches of neighbouring tokens with digits, and names around
an "at" or "@" with a dotted name behind it, are cut into segments, a linear
model scores each whole segment for each kind, and dynamic programming over
segments of bounded length picks boundaries and kinds together.  The model
learns from the pattern's own finds, with the telling first sign of numbers
removed in half of them and the signs of addresses spelled in other ways,
against all other stretches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from follownet.llm.tables import read_documents

KINDS = ("email", "ip", "card", "phone")
SPLIT_KINDS = ("none", "ip", "card", "phone", "email")  # what the field tells apart
TRAINING_ROWS = 4000
TRAINING_EXAMPLES = 3000
EXAMPLE_TOKENS = 64  # a longer stretch teaches as several examples
LONGEST_SEGMENT = 5
MARGIN = 2.0  # how much better than "none" a segment must score

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NUMBER_TOKEN = re.compile(r"\+?(?:\([0-9]+\)|[0-9])(?:[0-9().+-]*[0-9])?")
NUMBER_GAP = re.compile(r"\)? \(?")  # what may lie between neighbouring number tokens
AT = re.compile(r"(?i)(?<=[a-z0-9_])(?:\s?[\[({<]\s?(?:at|@)\s?[\])}>]\s?|\sat\s|\s?@\s?)(?=[a-z0-9])")
DOT = r"(?:\.|\s?[\[({<]\s?(?:dot|\.)\s?[\])}>]\s?|\sdot\s)"
DOTTED_NAME = re.compile(rf"(?i)[a-z0-9-]+(?:{DOT}[a-z0-9-]+)+")
DOT_BEFORE = re.compile(rf"(?i)(?<=[a-z0-9_]){DOT}$")
SPELLINGS = ((" at ", " dot "), (" @ ", "."), (" [at] ", " [dot] "), ("(at)", "."), ("@", " dot "))
CUES = (re.compile(r"(?i)mail|contact|write"), re.compile(r"(?i)tel|phone|call|fax|mobile"), re.compile(r"(?i)card|visa|pay"), re.compile(r"(?i)\bip\b|host|server"))


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            end = found.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans ``(kind, start, end)`` that the patterns and their checks accept."""
    spans = [(0, *s) for s in _emails(text)]
    spans += [(1, *m.span()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(d := digits_of(m.group())) <= 19 and luhn(d):
            spans.append((2, *m.span()))
    spans += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits_of(m.group())) <= 15]
    return spans


def segment_features(text: str, before: str, in_word: bool = False) -> np.ndarray:
    """Features of a whole candidate segment, of the words before it and of whether a letter touches it."""
    digits = digits_of(text)
    n = len(digits)
    groups = re.findall(r"[0-9]+", text)
    dots = text.count(".")
    at = AT.search(text)
    bare = at is not None and at.group().strip().lower() == "at"
    spelled = at is not None and re.search(r"(?i)\bdot\b", text[at.end():]) is not None
    return np.array([
        1.0, n < 7, 7 <= n < 9, 9 <= n <= 12, 13 <= n <= 15, 16 <= n <= 19, n > 19,
        16 <= n <= 19 and luhn(digits), len(groups) == 1, len(groups) == 2, 3 <= len(groups) <= 6,
        dots == 3 and len(groups) == 4 and all(len(g) <= 3 and int(g) <= 255 for g in groups),
        "(" in text or " " in text, "-" in text, text[0] in "+(", max(map(len, groups), default=0) <= 4, in_word,
        at is not None, at is not None and not bare, bare, spelled, bare and not spelled, at is not None and re.search("[0-9._-]", text[:at.start()]) is not None,
        *(bool(c.search(before)) for c in CUES)], dtype=float)


class Stretch:
    """Neighbouring number tokens, and every segment they can be cut into."""

    def __init__(self, text: str, tokens: list[tuple[int, int]]):
        self.size = len(tokens)
        before = text[max(0, tokens[0][0] - 24):tokens[0][0]]
        self.cuts = [(i, j) for j in range(1, self.size + 1) for i in range(max(0, j - LONGEST_SEGMENT), j)]
        self.spans = [(tokens[i][0], tokens[j - 1][1]) for i, j in self.cuts]
        self.features = np.stack([
            segment_features(text[a:b], before, text[a - 1:a].isalpha() or text[b:b + 1].isalpha()) for a, b in self.spans])

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Score of each segment and kind; only single tokens can be none of the kinds."""
        scores = self.features @ weights.T
        scores[[j - i > 1 for i, j in self.cuts], 0] = -np.inf
        return scores

    def expected(self, weights: np.ndarray) -> np.ndarray:
        """Probability of each segment and kind, by sums over all ways to cut the stretch."""
        scores = self.scores(weights)
        inner = np.logaddexp.reduce(scores, axis=1)
        ahead, behind = np.full(self.size + 1, -np.inf), np.full(self.size + 1, -np.inf)
        ahead[0] = behind[-1] = 0
        for (i, j), s in zip(self.cuts, inner, strict=True):
            ahead[j] = np.logaddexp(ahead[j], ahead[i] + s)
        for (i, j), s in zip(reversed(self.cuts), inner[::-1], strict=True):
            behind[i] = np.logaddexp(behind[i], behind[j] + s)
        edges = np.array([ahead[i] + behind[j] for i, j in self.cuts])
        return np.exp(scores + edges[:, None] - ahead[-1])

    def best(self, weights: np.ndarray) -> list[tuple[int, int, int]]:
        """The best way to cut the stretch, as spans of the kinds found."""
        scores = self.scores(weights)
        scores[:, 1:] -= MARGIN
        best, back = [0.0] + [-np.inf] * self.size, [None] * (self.size + 1)
        for at, (i, j) in enumerate(self.cuts):
            kind = int(scores[at].argmax())
            if best[i] + scores[at, kind] > best[j]:
                best[j], back[j] = best[i] + scores[at, kind], (i, at, kind)
        found, j = [], self.size
        while j:
            j, at, kind = back[j]
            if kind:
                found.append((KINDS.index(SPLIT_KINDS[kind]), *self.spans[at]))
        return found


def address_tokens(text: str, taken: list[tuple[int, int, int]]) -> list[list[tuple[int, int]]]:
    """Name, sign and dotted name of everything that may be a respelled address and that no accepted span touches."""
    found: list[list[tuple[int, int]]] = []
    spans = sorted((a, b) for _, a, b in taken)
    at = end = 0
    for m in AT.finditer(text):
        name = DOTTED_NAME.match(text, m.end())
        if not name:
            continue
        start = m.start()
        while start > end:
            if text[start - 1] in LOCAL:
                start -= 1
            elif dot := DOT_BEFORE.search(text[max(end, start - 10):start]):
                start -= len(dot.group())
            else:
                break
        while at < len(spans) and spans[at][1] <= start:
            at += 1
        if start < m.start() and not (at < len(spans) and spans[at][0] < name.end()):
            end = name.end()
            found.append([(start, m.start()), m.span(), name.span()])
    return found


def number_tokens(text: str, taken: list[tuple[int, int, int]]) -> list[list[tuple[int, int]]]:
    """Stretches of number tokens, one blank apart, that no accepted span touches.

    A token begins and ends with a digit, its plus sign or its own bracket, so
    commas, quotes and words may touch it without becoming part of it.
    """
    found: list[list[tuple[int, int]]] = []
    spans = sorted((a, b) for _, a, b in taken)
    at = 0
    for m in NUMBER_TOKEN.finditer(text):
        start, end = m.span()
        while at < len(spans) and spans[at][1] <= start:
            at += 1
        if at < len(spans) and spans[at][0] < end:
            continue
        if found and NUMBER_GAP.fullmatch(text, found[-1][-1][1], start):
            found[-1].append((start, end))
        else:
            found.append([(start, end)])
    return [tokens for tokens in found if sum(b - a for a, b in tokens) >= 7]


def stretches(text: str, taken: list[tuple[int, int, int]]) -> list[Stretch]:
    """All stretches of numbers that no accepted span touches, ready to be cut."""
    return [Stretch(text, tokens) for tokens in number_tokens(text, taken)]


def field_spans(text: str, taken: list[tuple[int, int, int]], weights: np.ndarray) -> list[tuple[int, int, int]]:
    """Spans that the field finds besides the accepted ones: addresses first, then numbers outside them."""
    addresses = [s for tokens in address_tokens(text, taken) for s in Stretch(text, tokens).best(weights)]
    return addresses + [s for stretch in stretches(text, taken + addresses) for s in stretch.best(weights)]


def respelled(text: str, start: int, end: int) -> Iterator[tuple[int, str, list[tuple[int, int]]]]:
    """An accepted address in every other spelling, and the word before it "at" its domain, which is a place."""
    before, after = text[max(0, start - 24):start], text[end:end + 1]
    name, domain = text[start:end].split("@")
    lines = [(SPLIT_KINDS.index("email"), before + name + at + domain.replace(".", dot) + after) for at, dot in SPELLINGS]
    for kind, line in [*lines, (0, f"{before.rstrip()} at {domain}{after}")]:
        for tokens in address_tokens(line, [])[-1:]:
            if not kind or tokens[0][0] == len(before):
                yield kind, line, tokens


def labelled_stretches(text: str) -> Iterator[tuple[int, str, list[tuple[int, int]]]]:
    """Training examples ``(kind, line, tokens)`` of a text: accepted spans, and stretches that are none of the kinds."""
    spans = pattern_spans(text)
    for kind, start, end in spans:
        if KINDS[kind] == "email":
            yield from respelled(text, start, end)
        else:
            span = text[start:end].lstrip("+") if start % 2 else text[start:end]
            line = text[max(0, start - 24):start] + span + text[end:end + 1]
            tokens = [m.span() for m in NUMBER_TOKEN.finditer(line, min(start, 24), min(start, 24) + len(span))]
            if len(tokens) <= LONGEST_SEGMENT:
                yield SPLIT_KINDS.index(KINDS[kind]), line, tokens
    for stretch in address_tokens(text, spans) + number_tokens(text, spans):
        for first in range(0, len(stretch), EXAMPLE_TOKENS):
            tokens = stretch[first:first + EXAMPLE_TOKENS]
            at = max(0, tokens[0][0] - 24)
            yield 0, text[at:tokens[-1][1] + 1], [(a - at, b - at) for a, b in tokens]


def draw_examples(texts: list[str], most: int) -> list[tuple[int, str, list[tuple[int, int]]]]:
    """At most ``most`` different examples of all texts, in the order of a hash.

    Each kind has an equal share; what a rare kind leaves of its share goes to the others.
    """
    found = {(kind, line, tuple(tokens)) for text in texts for kind, line, tokens in labelled_stretches(text)}
    seen, turns = [0] * len(SPLIT_KINDS), []
    for example in sorted(found, key=lambda e: (blake2b(repr(e).encode(), digest_size=8).digest(), e)):
        turns.append((seen[example[0]], example))
        seen[example[0]] += 1
    return [(kind, line, list(tokens)) for _, (kind, line, tokens) in sorted(turns, key=lambda t: t[0])[:most]]


def train(texts: list[str], steps: int = 60, most: int = TRAINING_EXAMPLES) -> np.ndarray:
    """Fit the field by gradient ascent on the likelihood of at most ``most`` labelled stretches of the texts."""
    examples: list[tuple[Stretch, np.ndarray]] = []
    for kind, line, tokens in draw_examples(texts, most):
        stretch = Stretch(line, tokens)
        truth = np.zeros((len(stretch.cuts), len(SPLIT_KINDS)))
        if kind:
            truth[stretch.cuts.index((0, len(tokens))), kind] = 1
        else:
            truth[[j - i == 1 for i, j in stretch.cuts], 0] = 1
        examples.append((stretch, truth))
    weights = np.zeros((len(SPLIT_KINDS), segment_features("0", "").size))
    weights[0, 0] = 1.0
    squares = np.full_like(weights, 1e-6)
    for step in range(steps if examples else 0):
        slope = -0.5 * weights
        for stretch, truth in examples:
            slope += (truth - stretch.expected(weights)).T @ stretch.features
        squares = 0.8 * squares + 0.2 * slope ** 2  # forgets the steep start, which would stall rare features
        weights = weights + 0.5 * slope / np.sqrt(squares * (1 + step))
    return weights


def describe(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in sorted(spans))


def find_personal_data(documents: DataFrame, weights: np.ndarray, output: str = "personal") -> DataFrame:
    """Add a struct with a count per kind, the pattern's spans and all spans of each whole text.

    Spans are ``kind:start:end`` in characters, end exclusive, by kind and start.
    Null and empty texts have none.  Rows are handled one by one, so repeated
    rows stay and other columns pass through.
    """
    fields = [f"n_{k}" for k in KINDS]

    @F.pandas_udf(", ".join(f"{f} long" for f in fields) + ", base string, spans string")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                spans = pattern_spans(text or "")
                more = field_spans(text or "", spans, weights)
                kinds = [s[0] for s in spans]
                rows.append((*(kinds.count(k) for k in range(len(KINDS))), describe(spans), describe(spans + more)))
            yield pd.DataFrame(rows, columns=[*fields, "base", "spans"])

    return documents.withColumn(output, find("text"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every stored document; the field is fitted on ``TRAINING_EXAMPLES`` from ``TRAINING_ROWS`` of them, at most."""
    documents = read_documents(spark, tables_dir).select("doc_id", "text")
    ids = documents.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    sample = (documents.join(F.broadcast(ids), "doc_id").where(F.col("text").rlike("[0-9]{2}|@"))
              .select("text").limit(TRAINING_ROWS).collect())
    found = find_personal_data(documents, train(sorted(r.text for r in sample)))
    return found.select("doc_id", *(f"personal.n_{k}" for k in KINDS),
                        F.sha2("personal.base", 256).alias("base_sha256"), "personal.spans")

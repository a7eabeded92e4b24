"""Toxicity scores from compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text.
A window of text that shrinks much further with the toxic dictionary than with
the ordinary one resembles toxic text.  The windows are single words, because
abuse is often one word in an otherwise ordinary text.  A compressor cannot
tell two lengths apart on so short an input, so each character is first spread
over three bytes: every phrase that a dictionary lacks then costs several bytes
instead of a fraction of one.  A logistic curve fitted on labelled documents
turns the largest gains of a document into a score between 0 and 1.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from follownet.llm.tables import held_out, keep_only, labelled_sample, read_documents
from follownet.sources.tables import read_table

TRAINING_ROWS = 5000
THRESHOLD = 0.3
LETTERS = re.compile(r"[^\W\d_]+")
LONGEST_WINDOW = 32
CACHED_WORDS = 400_000
LEVEL = 19
FRAME_BYTES = 8  # most that a frame adds to text that it cannot shrink
SHORTEST = 50  # distinct words; a shorter text is no more suspect than one of this length
LEAST_GAIN = 3  # smaller gains are noise
LEAST_DOCUMENTS = 2  # toxic documents that a word of the toxic training text is in


def windows(token: str) -> list[str]:
    """The words in a token; longer runs of letters are cut into overlapping windows."""
    if len(token) <= LONGEST_WINDOW and token.isalpha():
        return [token]
    found = []
    for word in LETTERS.findall(token):
        if len(word) <= LONGEST_WINDOW:
            found.append(word)
        else:
            found += [word[i:i + LONGEST_WINDOW] for i in range(0, len(word) - LONGEST_WINDOW // 2, LONGEST_WINDOW // 2)]
    return found


class CharacterCodes(dict):
    """Three fixed bytes for each character, computed when first asked for."""

    def __missing__(self, character: str) -> bytes:
        code = self[character] = hashlib.md5(character.encode("utf-8", "surrogatepass")).digest()[:3]
        return code


CODES = CharacterCodes()


def spread(window: str) -> bytes:
    """Three bytes per character, so that single characters weigh in a compressed length."""
    return b"".join(map(CODES.__getitem__, f" {window} "))


class WindowMeter:
    """Bytes that the toxic dictionary saves over the ordinary one, per token."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self._toxic, self._ordinary = self._compressor(toxic), self._compressor(ordinary)
        self.known: dict[str, int] = {}

    @staticmethod
    def _compressor(dictionary: bytes):
        settings = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_dict_id=0)
        data = zstandard.ZstdCompressionDict(dictionary)
        data.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(dict_data=data, compression_params=settings).compress

    def gain(self, token: str) -> int:
        known = self.known.get(token)
        if known is None:
            known = 0
            for window in windows(token):
                data = spread(window)
                with_toxic = len(self._toxic(data))
                if len(data) + FRAME_BYTES - with_toxic > max(known, LEAST_GAIN):
                    known = max(known, len(self._ordinary(data)) - with_toxic)
            if len(self.known) >= CACHED_WORDS:
                self.known.clear()
            self.known[token] = known
        return known

    def features(self, text: str | None) -> list[float]:
        """The three largest gains, how many words gain clearly, and the text's length."""
        tokens = set((text or "").lower().split())
        gains = sorted((g for g in map(self.gain, tokens) if g > LEAST_GAIN), reverse=True)
        top = (gains + [0, 0, 0])[:3]
        return [*top, np.log1p(sum(g >= 6 for g in gains)), np.log1p(max(len(tokens), SHORTEST))]


@lru_cache(maxsize=2)
def meter(toxic: bytes, ordinary: bytes) -> WindowMeter:
    return WindowMeter(toxic, ordinary)


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]
    constant: float | None = None

    def score(self, texts: pd.Series) -> pd.Series:
        if self.constant is not None:
            return pd.Series(self.constant, index=texts.index, dtype="float64")
        m = meter(self.toxic, self.ordinary)
        keep_only(m.known)
        x = np.array([[1.0, *m.features(t)] for t in texts]).reshape(-1, len(self.weights))
        return pd.Series(1 / (1 + np.exp(-np.clip(x @ np.array(self.weights), -30, 30))))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 30) -> np.ndarray:
    """Newton steps for logistic regression with a small ridge penalty."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1])
        w = w + np.linalg.solve(hessian, x.T @ (y - p) - ridge * w)
    return w


def _dictionary(counts: Counter, most: int, size: int, segment: int) -> bytes:
    samples = [s for w, n in sorted(counts.items()) for s in [spread(w)] * min(n, most)]
    random.Random(7).shuffle(samples)
    return zstandard.train_dictionary(size, samples[:300_000], k=segment, d=8).as_bytes()


def constant_model(sample: list[tuple[str, int]]) -> ToxicityModel:
    """A model without dictionaries, which gives each text the share of toxic examples in ``sample``."""
    share = sum(label for _, label in sample) / len(sample) if sample else 0.0
    return ToxicityModel(b"", b"", (), share)


def train(sample: list[tuple[str, int]]) -> ToxicityModel:
    """Train both dictionaries on two thirds of the sample and the curve on the rest.

    Words that ordinary documents use about as often stay out of the toxic
    training text.  Where the sample is too small or one-sided to train both
    dictionaries, the model gives every text the share of toxic examples, or 0
    without examples.
    """
    learn = [s for i, s in enumerate(sample) if i % 3]
    check = [s for i, s in enumerate(sample) if i % 3 == 0]
    seen = {0: Counter(), 1: Counter()}
    for text, label in learn:
        seen[label].update({w for token in text.lower().split() for w in windows(token)})
    docs = Counter(label for _, label in learn)
    if not docs[0] or not docs[1]:
        return constant_model(sample)
    peculiar = Counter({w: n for w, n in seen[1].items()
                        if n >= LEAST_DOCUMENTS and n / docs[1] > 4 * (seen[0][w] + 0.5) / docs[0]})
    try:
        toxic = _dictionary(peculiar, 50, 32_768, 32)
        ordinary = _dictionary(seen[0], 20, 112_640, 64)
    except zstandard.ZstdError:  # too little text for a dictionary
        return constant_model(sample)
    m = meter(toxic, ordinary)
    x = np.array([[1.0, *m.features(text)] for text, _ in check])
    weights = fit_logistic(x, np.array([label for _, label in check], dtype=float))
    return ToxicityModel(toxic, ordinary, tuple(map(float, weights)))


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text", output: str = "score") -> DataFrame:
    """Add a column with the toxicity of each whole text, 0 to 1.

    Null and empty texts have no windows and get the score of a text without
    any gain.  Every row is scored on its own, so repeated rows stay, and other
    columns pass through untouched.
    """
    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield model.score(texts)

    return documents.withColumn(output, toxicity(F.col(text)))


def train_from_tables(spark: SparkSession, tables_dir: str, max_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit the model on at most ``max_rows`` labelled documents outside the held-out quarter."""
    sample = labelled_sample(read_documents(spark, tables_dir), read_table(spark, tables_dir, "labels"), "toxic", max_rows)
    return train(sorted((r.text, r.label) for r in sample.collect()))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and decision for every stored document."""
    model = train_from_tables(spark, tables_dir)
    documents = read_documents(spark, tables_dir).select("doc_id", "text")
    return (score_toxicity(documents, model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))

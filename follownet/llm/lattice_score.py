"""Score texts by the probability of all their splits into subwords.

A word can be split into the pieces of an existing vocabulary in many ways, its
lattice.  The model gives every piece a weight, and a word's probability is the
sum over all splits of the product of their weights, found by a forward recursion
in log space.  Pieces never reach across white space, so a text's probability is
the product over its words and one end mark.

The vocabulary's own scores order its pieces and give the first weights.  One
round of re-estimation then counts how often each piece is expected in the words
of all training documents.  A training word is a piece of its own too, weighted by
its count; the pieces of the vocabulary share the rest, as much as there are distinct
words.  Both steps look at every distinct word once, however often it occurs.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from follownet.llm.tables import fold_ascii, read_documents, stored

VOCABULARY_FILE = "piece_bpe_32k.model"
WORD_START = "▁"
BLANKS = r"[\x20\x09-\x0D]+"
END = ""  # no word is empty, so the empty string can stand for the end of a text
FOLDS = 10
ADDED = 0.1
FREQUENT_WORDS = 1_000_000  # so many words at most are broadcast: those that make up a larger share than one in this
PRIOR_PIECES = 1000.0  # weight of the vocabulary's own scores against the counted pieces


class Lattice:
    """The pieces of a vocabulary with log weights; characters without a piece are split into bytes."""

    def __init__(self, weights: dict[str, float], byte_weights: list[float]):
        self.byte_weights = byte_weights
        # The beginnings of pieces are kept too, so that a search ends where no piece goes on.
        self.beginnings = {p[:n]: -math.inf for p in weights for n in range(1, len(p))} | weights

    def _edges(self, text: str) -> Iterator[tuple[int, int, float, str | None]]:
        """All pieces in ``text`` as ``(start, end, weight, piece)``, by start; ``piece`` is null for bytes."""
        get, size = self.beginnings.get, len(text)
        for start in range(size):
            if get(text[start], -math.inf) == -math.inf:
                yield start, start + 1, sum(self.byte_weights[b] for b in text[start].encode("utf-8", "surrogatepass")), None
            for end in range(start + 1, size + 1):
                piece = text[start:end]
                weight = get(piece)
                if weight is None:
                    break
                if weight > -math.inf:
                    yield start, end, weight, piece

    def forward(self, text: str, edges: Iterable[tuple[int, int, float, str | None]] | None = None) -> list[float]:
        """Log of the summed weight of all splits of each prefix."""
        reached = [-math.inf] * (len(text) + 1)
        reached[0] = 0.0
        for start, end, weight, _ in edges or self._edges(text):
            there, new = reached[end], reached[start] + weight
            if new > there:
                there, new = new, there
            reached[end] = there + math.log1p(math.exp(new - there)) if new > -math.inf else there
        return reached

    def log_probability(self, word: str) -> float:
        return self.forward(WORD_START + word)[-1]

    def expected_pieces(self, word: str, times: float, into: dict[str, float]) -> None:
        """Add how often each piece is expected in ``times`` occurrences of the word."""
        text = WORD_START + word
        edges = list(self._edges(text))
        before = self.forward(text, edges)
        after = [-math.inf] * len(text) + [0.0]
        for start, end, weight, _ in reversed(edges):
            there, new = after[start], after[end] + weight
            if new > there:
                there, new = new, there
            after[start] = there + math.log1p(math.exp(new - there)) if new > -math.inf else there
        for start, end, weight, piece in edges:
            share = times * math.exp(before[start] + weight + after[end] - before[-1])
            for part in [piece] if piece is not None else (f"<0x{b:02X}>" for b in text[start].encode("utf-8", "surrogatepass")):
                into[part] = into.get(part, 0.0) + share


def vocabulary_weights(path: str) -> dict[str, float]:
    """Probability of every piece, bytes as ``<0xNN>``, from a vocabulary whose scores fall with the rank."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_file=path)
    usable = [i for i in range(pieces.get_piece_size()) if not (pieces.is_control(i) or pieces.is_unknown(i))]
    order = sorted(usable, key=lambda i: (pieces.is_byte(i), -pieces.get_score(i), i))
    raw = {pieces.id_to_piece(i): 1.0 / (rank + 10) for rank, i in enumerate(order)}
    total = sum(raw.values())
    return {piece: weight / total for piece, weight in raw.items()}


def _lattice(weights: dict[str, float]) -> Lattice:
    names = [f"<0x{b:02X}>" for b in range(256)]
    floor = min(weights.values())
    return Lattice({p: math.log(w) for p, w in weights.items() if p not in names},
                   [math.log(weights.get(n, floor)) for n in names])


def train_weights(counts: DataFrame, prior: dict[str, float]) -> tuple[dict[str, float], float]:
    """Piece probabilities re-estimated from training words ``(word, c)``, and that of the end of a text.

    Only one number per piece of the vocabulary reaches the driver.
    """
    def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice, found = _lattice(prior), {}
        for batch in batches:
            for word, times in zip(batch["word"], batch["c"], strict=True):
                lattice.expected_pieces(word, times, found)
        yield pd.DataFrame({"piece": np.array(list(found), dtype=object), "times": np.array(list(found.values()), dtype="float64")})

    words = counts.where(F.col("c") > 0)
    found = {r.piece: r.times for r in (words.where(F.col("word") != END).mapInPandas(expect, "piece string, times double")
                                        .groupBy("piece").agg(F.sum("times").alias("times")).collect())}
    ends = words.where(F.col("word") == END).agg(F.sum("c")).first()[0] or 0
    total = sum(found.values()) + ends + 1 + PRIOR_PIECES
    return {p: (found.get(p, 0.0) + PRIOR_PIECES * w) / total for p, w in prior.items()}, (ends + 1) / total


def _tokens(documents: DataFrame) -> DataFrame:
    """One row ``(doc_id, word)`` per word, and one for the end of each text."""
    words = F.array_append(F.array_remove(F.split(F.coalesce("text", F.lit("")), BLANKS), ""), F.lit(END))
    return documents.select("doc_id", F.explode(words).alias("word")).withColumn("word", fold_ascii(F.col("word")))


def is_held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def score_texts(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)`` for every document.

    ``score`` is the log10 probability of the text under the subword model and
    ``base_score`` that under smoothed word counts, for comparison.  Both learn from
    all documents that are not held out.  Null and empty texts are one end mark.
    Rows that share a ``doc_id``, or have none, are scored as one document of
    several texts.  An empty table gives an empty result.
    """
    tokens = _tokens(documents)
    trains = (~is_held_out(F.col("doc_id"))).cast("long")
    counts = stored(tokens.groupBy("word").agg(F.sum(trains).alias("c"), F.count("*").alias("n")), "lattice-words")
    total = counts.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("train"), F.count_if(F.col("c") > 0).alias("distinct"),
                       F.coalesce(F.sum("n"), F.lit(0)).alias("all")).first()
    weights, end = train_weights(counts, vocabulary_weights(vocabulary))

    @F.pandas_udf(DoubleType())
    def log10_probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lattice = _lattice(weights)
        for words in batches:
            yield pd.Series([math.log10(end) if w == END else lattice.log_probability(w) / math.log(10) for w in words], dtype="float64")

    base = F.log10((F.col("c") + ADDED) / (total["train"] + ADDED * (total["distinct"] + 1)))
    # Splits share what the whole words leave: one part for each distinct training word.
    whole, splits = total["train"], total["distinct"] or 1
    split_part = F.col("split") + math.log10(splits / (whole + splits))
    score = F.when(F.col("c") > 0, F.log10((F.col("c") + splits * F.pow(F.lit(10.0), "split")) / (whole + splits))).otherwise(split_part)
    table = stored(counts.withColumn("split", log10_probability("word")).select(
        "word", "n", (F.col("c") > 0).cast("long").alias("known"), base.alias("base"), score.alias("score")), "lattice-scores")
    # Frequent words are few and make up most of a text; the others are rare enough for a join by word.
    often = F.col("n") * FREQUENT_WORDS >= total["all"]
    frequent = F.broadcast(table.where(often).drop("n"))
    figures = [F.count("*").alias("n"), F.sum("known").alias("known"), F.sum("base").alias("base"), F.sum("score").alias("score")]
    common = tokens.join(frequent, "word").groupBy("doc_id").agg(*figures)
    rare = (tokens.join(frequent, "word", "left_anti").join(table.where(~often).drop("n").hint("merge"), "word")
            .groupBy("doc_id").agg(*figures))
    return (common.unionByName(rare).groupBy("doc_id")
            .agg(*(F.sum(c).alias(c) for c in ("n", "known", "base", "score")))
            .select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), F.col("n").alias("n_tokens"),
                    F.col("known").alias("n_known"), F.lit(total["train"]).cast("long").alias("train_tokens"),
                    F.col("base").alias("base_score"), "score"))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every stored document; ``TOKENIZER_DIR`` names the folder with the vocabulary."""
    return score_texts(read_documents(spark, tables_dir), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))

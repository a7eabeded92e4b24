"""Find passages of benchmark items in documents with Wu-Manber search.

Texts are reduced to lower-case words with single spaces.  Every run of ten
words of a benchmark item is a pattern (a shorter item is one pattern).  The
search looks at the last block of a window as long as the shortest pattern: a
shift table says how far the window may move on, most often almost its whole
length; only where the shift is zero are the few patterns that end in this
block compared with the text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from follownet.llm.tables import read_documents
from follownet.sources.tables import read_table

WINDOW_WORDS = 10
SHARD_BYTES = 4_000_000
LENGTH_CLASSES = (8, 16, 32)  # patterns of much different lengths get tables of their own
WORD_BYTES = re.compile(rb"[0-9a-z\x80-\xff]")
TO_WORDS = bytes(c if WORD_BYTES.match(bytes([c])) else 32 for c in bytes(range(256)).lower())


def words(text: str | None) -> list[bytes]:
    """Lower-case words: runs of ASCII letters, digits and all non-ASCII characters."""
    return (text or "").encode().translate(TO_WORDS).split()


class PatternTable:
    """Shift table and suffix buckets for patterns of similar length."""

    def __init__(self, patterns: list[bytes]):
        self.window = min(map(len, patterns))
        self.block = min(8, (self.window + 1) // 2)
        self.far = self.window - self.block + 1
        self.shifts: dict[bytes, int] = {}
        self.buckets: dict[bytes, list[bytes]] = defaultdict(list)
        for pattern in patterns:
            for end in range(self.block, self.window + 1):
                block = pattern[end - self.block:end]
                self.shifts[block] = min(self.shifts.get(block, self.far), self.window - end)
            self.buckets[pattern[self.window - self.block:self.window]].append(pattern)

    def occurrences(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        block, far, shift_of, end, size = self.block, self.far, self.shifts.get, self.window, len(text)
        while end <= size:
            suffix = text[end - block:end]
            shift = shift_of(suffix, far)
            if shift:
                end += shift
                continue
            start = end - self.window
            for pattern in self.buckets[suffix]:
                if text.startswith(pattern, start):
                    yield start, pattern
            end += 1


class Benchmark:
    """The patterns of some benchmark items, ready to search."""

    def __init__(self, items: tuple[tuple[str | None, str | None], ...], window_words: int):
        self.items_of: dict[bytes, set[str]] = defaultdict(set)
        for item, text in items:
            found = words(text)
            for i in range(max(1, len(found) - window_words + 1) if found else 0):
                pattern = b" " + b" ".join(found[i:i + window_words]) + b" "
                self.items_of[pattern].update([item] if item is not None else [])
        classes = defaultdict(list)
        for pattern in self.items_of:
            classes[sum(len(pattern) >= c for c in LENGTH_CLASSES)].append(pattern)
        self.tables = [PatternTable(p) for p in classes.values()]

    def search(self, text: str | None) -> tuple[int, list[int], list[int], list[str]]:
        """Word count, first and end word of each merged hit, and the items found."""
        found = words(text)
        line = b" " + b" ".join(found) + b" "
        hits = sorted((start, len(p.split()), p) for t in self.tables for start, p in t.occurrences(line))
        firsts: list[int] = []
        ends: list[int] = []
        items: set[str] = set()
        word = at = 0
        for start, length, pattern in hits:
            word, at = word + line.count(b" ", at, start), start
            items |= self.items_of[pattern]
            if ends and word <= ends[-1]:
                ends[-1] = max(ends[-1], word + length)
            else:
                firsts.append(word)
                ends.append(word + length)
        return len(found), firsts, ends, sorted(items)


@lru_cache(maxsize=4)
def prepared(items: tuple[tuple[str | None, str | None], ...], window_words: int) -> Benchmark:
    return Benchmark(items, window_words)


def item_shards(benchmark: DataFrame) -> list[tuple[tuple[str | None, str | None], ...]]:
    """The benchmark's items in shards of at most ``SHARD_BYTES`` of text, one item at least."""
    shards, size = [[]], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if shards[-1] and size + len(row.text or "") > SHARD_BYTES:
            shards, size = [*shards, []], 0
        shards[-1].append((row.item_id, row.text))
        size += len(row.text or "")
    return [tuple(s) for s in shards]


def _search_column(text: Column, items: tuple, window_words: int) -> Column:
    @F.pandas_udf("words long, firsts array<long>, ends array<long>, items array<string>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bench = prepared(items, window_words)
        for texts in batches:
            yield pd.DataFrame([bench.search(t) for t in texts], columns=["words", "firsts", "ends", "items"])

    return search(text)


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, text: str = "text",
                            output: str = "leak", window_words: int = WINDOW_WORDS) -> DataFrame:
    """Add a struct with ``n_words``, ``n_hit`` (words inside a passage) and sorted ``items``.

    The benchmark is a stated set that is read on the driver and sent to the
    tasks in shards of bounded size; a larger benchmark means more search
    columns, each over all documents.  Null and empty texts have no words, an
    item without words is never found, an item without an id is found but not
    named, and an id that several items share is named once.
    """
    shards = [_search_column(F.col(text), items, window_words) for items in item_shards(benchmark)]
    names = [f"{output}_shard_{i}" for i in range(len(shards))]
    found = documents.select("*", *(s.alias(n) for s, n in zip(shards, names, strict=True)))
    spans = F.array_sort(F.concat(*(
        F.transform(F.arrays_zip(F.col(n)["firsts"].alias("first"), F.col(n)["ends"].alias("end")),
                    lambda s: F.struct(s["first"].alias("first"), s["end"].alias("end"))) for n in names)))
    covered = F.aggregate(
        spans, F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("words")),
        lambda seen, s: F.struct(
            F.greatest(seen["end"], s["end"]).alias("end"),
            (seen["words"] + F.greatest(F.lit(0), s["end"] - F.greatest(seen["end"], s["first"]))).alias("words")),
        lambda seen: seen["words"])
    items = F.array_sort(F.array_distinct(F.concat(*(F.col(n)["items"] for n in names))))
    return found.withColumn(output, F.struct(
        F.col(names[0])["words"].alias("n_words"), covered.alias("n_hit"), items.alias("items"))).drop(*names)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every stored document, how much of it repeats benchmark items, and which."""
    documents = read_documents(spark, tables_dir).select("doc_id", "text")
    found = find_benchmark_passages(documents, read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "leak.n_words", "leak.n_hit", F.size("leak.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leak.items", ","), 256).alias("items_sha256"),
        (F.col("leak.n_hit") > 0).alias("contaminated"))

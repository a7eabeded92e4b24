"""Documents whose sets of word shingles are similar, found by partitioned signatures.

The shingle domain is cut into partitions.  Two sets with a Jaccard similarity
of at least 0.8 differ in few shingles, so with more partitions than possible
differences some partition is the same in both sets: its content is their shared
signature.  The number of partitions follows from the set size, so sizes are
banded, and a set whose partner may lie in the next band signs there too.

An empty partition says nothing.  There are spare partitions for those; a set
with more empty ones than spares signs again with another family of partitions.
Both sets of a pair that agrees on empty partitions only have so many of them,
so no pair is lost.  The first family leaves out shingles that are common in a
sample, since unrelated documents share those; any choice of them is correct.

Signatures travel packed, eight bytes each, in buckets that grow in number with
the corpus.  Where several sets share one, those that may be similar are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from follownet.llm.components import connected_components
from follownet.llm.tables import keep_only, read_documents, stored
from follownet.session import settings

SHINGLE = 5
BAND_RATIO = 1.6
FAMILIES = 4
SAMPLE_ROWS = 2000
COMMON_IN = 5  # sampled documents
BUCKET_BYTES = 8_000_000  # text behind one bucket of signatures
CROWD = 16  # more sets than this with one signature are not paired one by one
BLOCK_SETS = 500
LOWER = bytes(range(256)).lower()
CACHED_WORDS = 100_000
SIGNED_TOGETHER = 2048  # texts; a signature names its text among these in 14 bits
SMALL_BATCHES = {  # texts and sets are long rows, and every Python worker holds a batch of them more than once
    "spark.sql.execution.arrow.maxRecordsPerBatch": SIGNED_TOGETHER,
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        code = xxhash.xxh64_intdigest(word)
        if len(self) < CACHED_WORDS:
            self[word] = code
        return code


WORDS = WordHashes()


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of unsigned 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's runs of five words, A-Z in lower case.

    A text of fewer words is one shingle; one without words has none.
    """
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    codes = np.fromiter(map(WORDS.__getitem__, words), dtype=np.uint64, count=len(words))
    width = min(SHINGLE, len(words))
    runs = codes[:len(codes) - width + 1].copy()
    for i in range(1, width):
        runs *= np.uint64(0x100000001B3)
        runs += codes[i:len(codes) - width + 1 + i]
    return np.unique(mix(runs + np.uint64(width)))


def band(size: int) -> int:
    return math.ceil(math.log(size) / math.log(BAND_RATIO) - 1e-9)


def band_top(number: int) -> int:
    """The largest size in a band, so that ``band(size) <= number`` exactly when ``size <= band_top(number)``."""
    top = int(BAND_RATIO ** number)
    while band(top + 1) <= number:
        top += 1
    while band(top) > number:
        top -= 1
    return top


def signatures(found: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, int]:
    """Signatures of a set of shingle hashes, such that similar sets share one at least.

    Also returns how many partitions with content the set signed.  A similar set
    that is not smaller shares all of those but the ones that differ.  The count
    is 0, which promises nothing, if the set needed a second family.
    """
    size, out, filled = len(found), [], len(found)
    own = band(size)
    bands = [own] + ([own + 1] if size * 5 // 4 > band_top(own) else [])
    rare = found[~np.isin(found, common, assume_unique=True)] if len(common) else found
    for number in bands:
        top = band_top(number) // 4 + 1
        spare = top // 5 + 1
        used = size // 4 + 1 + spare
        for family in range(FAMILIES):
            features = rare if family == 0 else found if family == 1 else np.sort(mix(found + np.uint64(family)))
            places = ((features >> np.uint64(32)) * np.uint64(top + spare)) >> np.uint64(32)
            features, places = features[places < used], places[places < used]
            starts = np.flatnonzero(np.diff(places, prepend=np.uint64(2**63)))
            tag = np.uint64((number << 48) + (family << 40))
            if len(starts):
                out.append(mix(np.add.reduceat(mix(features), starts) ^ mix(places[starts] + tag)))
            filled = min(filled, len(starts)) if family == 0 and used - len(starts) <= spare else 0 if family == 0 else filled
            if used - len(starts) <= spare:
                break
        else:
            out.append(mix(np.array([tag], dtype=np.uint64)))
    return np.concatenate(out), filled


def set_key(found: np.ndarray) -> int:
    """One signed 64-bit number for a whole set."""
    return int(mix(np.array([found.sum() + np.uint64(len(found))], dtype=np.uint64)).view(np.int64)[0])


def _sign(batches: Iterator[pd.DataFrame], common: np.ndarray, bits: int) -> Iterator[pd.DataFrame]:
    """Rows of three kinds: one per document, packed signatures per bucket, and signatures shared within a batch."""
    task, batch = TaskContext.get().partitionId(), 0
    for frame in batches:
        for at in range(0, len(frame), SIGNED_TOGETHER):
            part = frame.iloc[at:at + SIGNED_TOGETHER]
            base = (task << 36) + (batch << 14)
            batch += 1
            seen: set[int] = set()
            keys, sizes, filled, signed, owners = [], [], [], [], []
            for i, text in enumerate(part["text"]):
                found = shingles(text)
                key = set_key(found) if len(found) else None
                keys.append(key)
                sizes.append(len(found))
                filled.append(0)
                if key is not None and key not in seen:
                    seen.add(key)
                    codes, filled[-1] = signatures(found, common)
                    signed.append(codes)
                    owners.append(np.full(len(signed[-1]), i, dtype=np.uint64))
            yield pd.DataFrame({"node": base + np.arange(len(part)), "doc_id": part["doc_id"].astype("Int64").array,
                                "key": pd.array(keys, dtype="Int64"), "n": sizes, "filled": filled})
            if not signed:
                continue
            signature, owner = np.concatenate(signed), np.concatenate(owners)
            order = np.argsort(signature, kind="stable")
            signature, owner = signature[order], owner[order]
            first = np.diff(signature, prepend=~signature[:1]) != 0
            shared = ~first | ~np.append(first[1:], True)
            tail = signature << np.uint64(bits) >> np.uint64(14) if bits else signature >> np.uint64(14)
            bucket = (signature >> np.uint64(64 - bits)).astype(np.int64)
            yield pd.DataFrame({"node": base + owner[shared].astype(np.int64), "bucket": bucket[shared],
                                "tail": tail[shared].astype(np.int64)})
            packed = (tail[first] << np.uint64(14)) | owner[first]
            cuts = np.flatnonzero(np.diff(bucket[first], prepend=-1))
            yield pd.DataFrame({"node": base, "bucket": bucket[first][cuts],
                                "packed": [p.tobytes() for p in np.split(packed, cuts[1:])]})


SIGNED = "node long, doc_id long, key long, n long, filled long, bucket long, tail long, packed binary"


def _sign_all(batches: Iterator[pd.DataFrame], common: np.ndarray, bits: int) -> Iterator[pd.DataFrame]:
    keep_only(WORDS)
    columns = [c.split()[0] for c in SIGNED.split(", ")]
    for frame in _sign(batches, common, bits):
        yield frame.reindex(columns=columns).astype({c: "Int64" for c in columns[:-1]})
    WORDS.clear()  # Python workers live on after a task


def _shared_in_bucket(frame: pd.DataFrame) -> pd.DataFrame:
    """Signatures that more than one batch has, with the documents that have them."""
    parts = [np.frombuffer(p, dtype=np.uint64) for p in frame["packed"]]
    packed = np.concatenate(parts)
    tail = packed >> np.uint64(14)
    order = np.argsort(tail, kind="stable")
    tail = tail[order]
    first = np.diff(tail, prepend=~tail[:1]) != 0
    shared = ~first | ~np.append(first[1:], True)
    chosen = order[shared]
    base = np.repeat(frame["node"].to_numpy(), [len(p) for p in parts])[chosen]
    return pd.DataFrame({"node": base + (packed[chosen] & np.uint64(0x3FFF)).astype(np.int64),
                         "bucket": frame["bucket"].iloc[0], "tail": tail[shared].astype(np.int64)})


def _hash_texts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    keep_only(WORDS)
    for texts in batches:
        found = [shingles(t) for t in texts]
        yield pd.DataFrame({"key": [set_key(f) for f in found], "hashes": [f.tobytes() for f in found]})
    WORDS.clear()


def _hash_sets(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """The shingle hashes of each wanted set, ``(key, hashes)``; ``wanted`` has ``doc_id, key``."""
    one = wanted.groupBy("key").agg(F.min("doc_id").alias("doc_id"))
    rows = documents.select("doc_id", "text").join(
        one.select(F.col("doc_id").alias("d"), F.col("key").alias("k")), F.col("doc_id").eqNullSafe(F.col("d")))
    hashed = F.pandas_udf(_hash_texts, "key long, hashes binary").asNondeterministic()  # else the test of its result is moved below the join, over all texts
    return (rows.select("k", hashed("text").alias("h")).where("k = h.key").select("h.key", "h.hashes")
            .dropDuplicates(["key"]))


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` of set keys whose sets have a Jaccard similarity of at least 0.8."""
    @F.pandas_udf("boolean")
    def linked(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for left, right in batches:
            out = []
            for x, y in zip(left, right, strict=True):
                a, b = np.frombuffer(x, dtype=np.uint64), np.frombuffer(y, dtype=np.uint64)
                both = len(np.intersect1d(a, b, assume_unique=True))
                out.append(100 * both >= 80 * (len(a) + len(b) - both))
            yield pd.Series(out, dtype=bool)

    return (pairs.join(sets.selectExpr("key a", "hashes x"), "a").join(sets.selectExpr("key b", "hashes y"), "b")
            .where(linked("x", "y")).select("a", "b"))


def _links_in_block(frame: pd.DataFrame) -> pd.DataFrame:
    """Ties each set to the smallest key that similar sets of two blocks connect it to."""
    frame = frame.sort_values("key", ignore_index=True)
    found = [np.frombuffer(h, dtype=np.uint64) for h in frame["hashes"]]
    sizes = np.array([len(f) for f in found], dtype=np.float32)
    values, places, counts = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
    owners = np.repeat(np.arange(len(found)), sizes.astype(int))
    column = np.cumsum(counts > 1) - 1
    several = counts[places] > 1
    owners, places = owners[several], column[places[several]]
    both = np.zeros((len(found), len(found)), dtype=np.float32)
    for at in range(0, int(places.max(initial=-1)) + 1, 4096):
        here = (places >= at) & (places < at + 4096)
        holds = np.zeros((len(found), 4096), dtype=np.float32)
        holds[owners[here], places[here] - at] = 1
        both += holds @ holds.T
    linked = 100 * both >= 80 * (sizes[:, None] + sizes[None, :] - both)
    np.fill_diagonal(linked, True)
    label = np.arange(len(found))
    while True:
        lower = np.where(linked, label[None, :], len(found)).min(axis=1)
        lower = np.minimum(lower, lower[lower])
        if (lower == label).all():
            break
        label = lower
    keys = frame["key"].to_numpy()
    return pd.DataFrame({"a": keys[label], "b": keys})[label != np.arange(len(found))]


def _links_in_crowds(ties: DataFrame, sets: DataFrame) -> DataFrame:
    """Links among sets that chains of ties ``(a, b)`` connect.

    Sets on a chain form a crowd.  A crowd is dealt
    into blocks of about ``BLOCK_SETS`` sets, and each pair of blocks is compared
    in a task of its own.  So a set travels once per block of its crowd, not once
    per pair, and each task returns one row per set at most.
    """
    crowds = connected_components(ties)
    blocks = crowds.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("blocks"))
    dealt = crowds.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    paired = (dealt.select("component", F.col("node").alias("key"), "block", other.alias("other"))
              .select("component", "key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")))
    return (paired.join(sets, "key").groupBy("component", "i", "j")
            .applyInPandas(_links_in_block, "a long, b long"))


def _pairs_by_rare_shingles(open_sets: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs ``(a, b)`` to compare, and ties ``(a, b)`` that connect sets to compare all with all.

    Together they hold all similar sets of different components among ``open_sets``.

    Similar sets share four fifths of either set.  So with all shingles in one
    order, they share one among the first fifth, and one more, of each.  The order
    is by falling rarity: sets that only share a common passage do not meet there,
    nor do those of a large group whose own shingles are more than a fifth.
    Where more than ``CROWD`` sets meet, they are tied instead of paired.
    """
    @F.pandas_udf("array<long>")
    def unpacked(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for hashes in batches:
            yield pd.Series([np.frombuffer(h, dtype=np.int64) for h in hashes])

    held = stored(sets.join(open_sets, "key").select("key", "component", "n", F.explode(unpacked("hashes")).alias("shingle")),
                  "ngram-held")
    several = held.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    in_key = Window.partitionBy("key")
    first = (held.join(several, "shingle")
             .withColumn("others", F.col("n") - F.count("*").over(in_key))
             .withColumn("place", F.row_number().over(in_key.orderBy("holders", "shingle")))
             .where("others + place <= n div 5 + 1").select("shingle", "key", "component", "n"))
    first = stored(first, "ngram-first")
    met = (first.groupBy("shingle").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.min("key").alias("least"),
                                        F.count("*").alias("members")).where("x < y").drop("x", "y"))
    first = first.join(met, "shingle")
    few = first.where(F.col("members") <= CROWD)
    pairs = (few.selectExpr("shingle", "key a", "component ca", "n na")
             .join(few.selectExpr("shingle", "key b", "component cb", "n nb"), "shingle")
             .where("ca <> cb and (na < nb or na = nb and a < b) and 5 * na >= 4 * nb").select("a", "b").distinct())
    ties = first.where((F.col("members") > CROWD) & (F.col("key") != F.col("least"))).selectExpr("key a", "least b").distinct()
    return pairs, ties


def common_shingles(documents: DataFrame) -> np.ndarray:
    """Shingles that occur in several of at most ``SAMPLE_ROWS`` sampled documents."""
    ids = documents.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    texts = documents.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left_semi").limit(SAMPLE_ROWS).collect()
    found = [shingles(r.text) for r in texts]
    values, counts = np.unique(np.concatenate([*found, np.empty(0, dtype=np.uint64)]), return_counts=True)
    return values[counts >= COMMON_IN]


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``documents``.

    The component is the smallest ``doc_id`` that chains of similar documents
    reach.  Documents without words, or without text, link with nothing.  Rows
    that repeat an id or a text are linked like other equal texts; rows without
    an id take part, but only give their component's id if no other row has one.

    Equal sets are one node.  Each node is first compared with the node that
    shares most signatures with it among the smallest of each signature.  Sets
    with a signature that still spans several components are then compared
    where they share one of their rarest shingles, as all similar sets do.  This
    makes the result exact.
    """
    with settings(documents.sparkSession, SMALL_BATCHES):
        return _near_duplicates(documents)


def _near_duplicates(documents: DataFrame) -> DataFrame:
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(24, max(1, math.ceil(math.log2(size / BUCKET_BYTES + 1))))
    signed = stored(documents.select("doc_id", "text").mapInPandas(
        partial(_sign_all, common=common_shingles(documents), bits=bits), SIGNED), "ngram-signed")
    rows = signed.where("n is not null").select("node", "doc_id", "key", "n", "filled")
    across = (signed.where("packed is not null").select("node", "bucket", "packed")
              .groupBy("bucket").applyInPandas(_shared_in_bucket, "node long, bucket long, tail long"))
    within = signed.where("tail is not null").select("node", "bucket", "tail")
    shared = (across.unionByName(within).join(rows.select("node", "key"), "node")
              .select(F.xxhash64("bucket", "tail").alias("signature"), "key").distinct())
    several = shared.groupBy("signature").agg(F.min("key").alias("least"), F.max("key").alias("most")).where("least < most")
    shared = stored(shared.join(several.select("signature", "least"), "signature"), "ngram-shared")
    # A similar set leaves at most a quarter of the size, and one for rounding, of the filled partitions unshared.
    sizes = rows.groupBy("key").agg(F.first("n").alias("n"), F.max("filled").alias("filled"))
    hopeful = stored(shared.groupBy("key").count().join(sizes, "key").where("count >= filled - n div 4 - 1").drop("count"),
                     "ngram-hopeful")
    shared = shared.join(hopeful.select("key"), "key")
    sets = stored(_hash_sets(documents, rows.join(hopeful, "key", "left_semi")), "ngram-sets")

    best = (shared.join(hopeful.select(F.col("key").alias("least")), "least").where("key <> least").groupBy("key", "least").count()
            .groupBy("key").agg(F.max_by("least", F.struct("count", "least")).alias("b")).withColumnRenamed("key", "a"))
    links = stored(_similar(best, sets), "ngram-links")
    labels = connected_components(links)

    def labelled(frame: DataFrame) -> DataFrame:
        return frame.join(labels.withColumnRenamed("node", "key"), "key", "left").withColumn(
            "component", F.coalesce("component", "key"))

    open_sets = labelled(shared.select("signature", "key"))
    across = open_sets.groupBy("signature").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    open_sets = open_sets.join(across.select("signature"), "signature").select("key", "component").distinct().join(hopeful, "key")
    pairs, ties = _pairs_by_rare_shingles(open_sets, sets)
    labels = connected_components(links.unionByName(_similar(pairs, sets)).unionByName(_links_in_crowds(ties, sets)))

    placed = labelled(rows)
    ids = placed.where("key is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (placed.join(ids, "component", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count and component of near-equal texts for every stored document."""
    return near_duplicates(read_documents(spark, tables_dir))

"""Token ids in directly addressable codes.

An id is split into chunks of eight bits, lowest first.  Level 0 holds the
first chunk of every id; a bitmap marks the ids that go on, and level 1 holds
the next chunk of those only, and so on.  A rank directory counts the marks
before every 64th id, so the place of an id's next chunk, and with it any
single id, is found without decoding its neighbours.

A store is a Parquet folder with one row per document in ascending id order:
Spark's writer commits it task by task, so it survives lost executors and
works on any storage that Spark can write.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from follownet.llm.tables import read_documents
from follownet.session import new_run_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
BLOCK = 64
CACHED_WORDS = 400_000
PIECE_CHARS = 1_000_000  # texts are split into words this many characters at a time
LONGEST_CACHED = 40
JOINED_WORDS = 2000
SPACE_MARK = "\u0120"  # how the vocabulary writes a space
OTHER_SPACE = re.compile(r"[^\S \n]")
WORD_START = re.compile(r" (?=\S)")
LETTER = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
MARK = "!-/:-@\\[-`{-~"
OTHER_CHARACTER = re.compile(f"[^{LETTER}0-9{MARK} \n]")
# The tokenizer's own rule for cutting a text, for texts without other characters.
RUNS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTER}]+| ?[0-9]+| ?[{MARK}]+|\s+(?!\S)|\s+")


def encode_ids(ids: np.ndarray) -> bytes:
    """Directly addressable codes of unsigned 32-bit ids.

    Layout, all numbers little-endian 32-bit: the count of ids; then for each
    level its chunks, the bitmap padded to whole blocks, and the rank directory.
    A level without marks is the last.
    """
    parts = [np.uint32(len(ids)).tobytes()]
    rest = ids.astype(np.uint32)
    while len(rest):
        more = rest > 0xFF
        blocks = -(-len(rest) // BLOCK)
        bitmap = np.zeros(blocks * BLOCK, dtype=bool)
        bitmap[:len(rest)] = more
        per_block = bitmap.reshape(blocks, BLOCK).sum(axis=1)
        ranks = np.concatenate([[0], np.cumsum(per_block)]).astype(np.uint32)
        parts += [rest.astype(np.uint8).tobytes(), np.packbits(bitmap, bitorder="little").tobytes(), ranks.tobytes()]
        rest = rest[more] >> np.uint32(8)
    return b"".join(parts)


class DirectCodes:
    """Read access to encoded ids: ``codes[i]`` for one, ``all_ids()`` for all."""

    def __init__(self, data: bytes):
        self._count = int(np.frombuffer(data, "<u4", 1)[0])
        self._levels = []
        at, size = 4, self._count
        while size:
            blocks = -(-size // BLOCK)
            chunks = np.frombuffer(data, np.uint8, size, at)
            bitmap = np.frombuffer(data, np.uint8, blocks * BLOCK // 8, at + size)
            at += size + blocks * BLOCK // 8
            ranks = np.frombuffer(data, "<u4", blocks + 1, at)
            at += 4 * (blocks + 1)
            self._levels.append((chunks, bitmap, ranks))
            size = int(ranks[-1])

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self._count:
            raise IndexError(i)
        value = 0
        for level, (chunks, bitmap, ranks) in enumerate(self._levels):
            value |= int(chunks[i]) << (8 * level)
            if not bitmap[i >> 3] >> (i & 7) & 1:
                break
            block = i // BLOCK
            marks = int.from_bytes(bitmap[block * BLOCK // 8:(block + 1) * BLOCK // 8].tobytes(), "little")
            i = int(ranks[block]) + (marks & ((1 << (i % BLOCK)) - 1)).bit_count()
        return value

    def all_ids(self) -> np.ndarray:
        ids = np.zeros(self._count, dtype=np.uint32)
        places = np.arange(self._count)
        for level, (chunks, bitmap, _) in enumerate(self._levels):
            ids[places] |= chunks.astype(np.uint32) << np.uint32(8 * level)
            places = places[np.unpackbits(bitmap, count=len(chunks), bitorder="little").astype(bool)]
        return ids


class WordTokenizer:
    """Whole-text encoding that looks up pieces it has met before.

    The tokenizer cuts a text into runs of letters, digits or marks, each with the
    space before it, and never joins two of them.  Texts of common characters are cut
    by the same rule, others before the space that leads a word.  A text's ids are
    those of its pieces in turn.  A text that holds the name of an added token is
    encoded as a whole, and the name becomes that token.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        names = [re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._added = re.compile("|".join(names) or r"(?!)")
        # Token ids that begin with the space before a word.
        self._begins = np.zeros(max(self._tokenizer.get_vocab().values()) + 1, dtype=bool)
        self._begins[[i for token, i in self._tokenizer.get_vocab().items() if token.startswith(SPACE_MARK)]] = True
        self._ends_line = np.zeros(len(self._begins), dtype=bool)
        self._ends_line[self._tokenizer.encode("\n", add_special_tokens=False).ids] = True
        self._known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes()
                for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_joined(self, pieces: list[str], mark: str, starts: np.ndarray) -> Iterator[tuple[str, bytes]]:
        """Each piece with its ids; ``mark`` goes before each, and ``starts`` tells which ids begin a piece."""
        for at in range(0, len(pieces), JOINED_WORDS):
            some = pieces[at:at + JOINED_WORDS]
            data = self._encode([mark + mark.join(some)])[0]
            cuts = (4 * np.flatnonzero(starts[np.frombuffer(data, dtype="<u4")])).tolist()
            skipped = 4 * len(mark)
            yield from ((p, data[a + skipped:b]) for p, a, b in zip(some, cuts, [*cuts[1:], len(data)], strict=True))

    def _encode_pieces(self, pieces: set[str]) -> dict[str, bytes]:
        """The ids of each piece.

        Pieces that begin with their only space are joined, encoded together and cut
        apart where a token begins with a space.  Letters without a space are joined
        by line ends.  The few others are encoded alone.
        """
        spaced, letters, alone = [], [], []
        for piece in pieces:
            if piece.isalpha():
                letters.append(piece)
            elif piece[:1] == " " and (piece[1:].isalpha() or len(piece) > 1 and " " not in piece[1:] and not self._added.search(piece)):
                spaced.append(piece)
            else:
                alone.append(piece)
        found = dict(zip(alone, self._encode(alone), strict=True))
        found.update(self._encode_joined(spaced, "", self._begins))
        found.update(self._encode_joined(letters, "\n", self._ends_line))
        return found

    def _split(self, text: str) -> list[str]:
        if self._added.search(text):
            return [text]
        if not OTHER_CHARACTER.search(text):
            return RUNS.findall(text)
        wide = "  " in text or "\n " in text or text.endswith(" ") or OTHER_SPACE.search(text)
        first, *rest = WORD_START.split(text) if wide else text.split(" ")
        return [first, *[f" {word}" for word in rest]]

    def ids(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text in turn, holding the words of few texts at a time."""
        piece, size = [], 0
        for text in texts:
            piece.append(text)
            size += len(text)
            if size >= PIECE_CHARS:
                yield from self._ids_together(piece)
                piece, size = [], 0
        if piece:
            yield from self._ids_together(piece)

    def _ids_together(self, texts: list[str]) -> list[np.ndarray]:
        split = [self._split(t) for t in texts]
        known = self._known
        new = self._encode_pieces(set().union(*split).difference(known))
        full = len(known) >= CACHED_WORDS
        known.update(new)
        found = [np.frombuffer(b"".join(map(known.__getitem__, pieces)), dtype="<u4") for pieces in split]
        for piece in new:
            if full or len(piece) > LONGEST_CACHED:
                del known[piece]
        return found


@lru_cache(maxsize=1)
def tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def write_token_store(documents: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Encode every whole text and write the ids, in ascending ``doc_id`` order, to a new folder.

    ``end_id`` closes each document.  Null and empty texts hold the end id
    alone; rows without a ``doc_id`` come first; rows that repeat an id are
    stored one after the other.  ``before`` counts the ids that precede a
    document in its part: a part is encoded in order, so it is a running total.
    """
    @F.pandas_udf("codes binary, n_tokens long, before long")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words, total = tokenizer(tokenizer_path), 0
        for texts in batches:
            codes, counts = [], np.zeros(len(texts), dtype="int64")
            for at, ids in enumerate(words.ids([t or "" for t in texts])):
                codes.append(encode_ids(np.append(ids, np.uint32(end_id))))
                counts[at] = len(ids) + 1
            ends = total + np.cumsum(counts)
            yield pd.DataFrame({"codes": codes, "n_tokens": counts, "before": ends - counts})
            total = int(ends[-1]) if len(ends) else total

    (documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .select("doc_id", F.spark_partition_id().alias("part"), encode("text").alias("ids"))
     .select("doc_id", "part", "ids.before", "ids.n_tokens", "ids.codes").write.parquet(path))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents with ``start``, the number of ids in all documents before each.

    The table that is broadcast has one row per written part.
    """
    store = spark.read.parquet(path)
    parts = store.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    offsets = parts.select("part", (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias("offset"))
    return (store.join(F.broadcast(offsets), "part")
            .select("doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "codes"))


@F.pandas_udf(LongType())
def ids_checksum(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """CRC-32 of a document's ids as little-endian 32-bit numbers."""
    for codes in batches:
        yield pd.Series([zlib.crc32(DirectCodes(c).all_ids().astype("<u4").tobytes()) for c in codes], dtype="int64")


def token_report(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Store the ids of ``documents`` and describe each document from the stored files."""
    spark = documents.sparkSession
    path = new_run_dir(spark, "token-store")
    write_token_store(documents, path, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", ids_checksum("codes").alias("ids_crc32"))


def document_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every stored document's ids, read back from a new token store."""
    return token_report(read_documents(spark, tables_dir))

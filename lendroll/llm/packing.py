"""Packing by concatenation and cutting.

Documents are tokenised once and written with their offset inside the
partition.  The totals of the partitions, a table with one row each, give
the offset of every partition in the concatenated stream; each document then
knows which fixed windows it crosses and cuts itself there.  Ids travel as the
bytes of little-endian 32-bit numbers, which Spark can cut without Python.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendroll.llm.common import read_table, release_memory, written
from lendroll.session import ship_package

if TYPE_CHECKING:
    from tokenizers import Tokenizer

WINDOW = 1024
END_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
CACHE_PIECES = 350_000
ID_BYTES = 4

#: How byte-level BPE cuts a text before it merges.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space next to a space: such texts are split with more care.
LOOSE_SPACE = re.compile(r" \s|\s ")
#: A single space between two other characters: byte-level BPE never merges across it.
BOUNDARY = re.compile(r"(?<=\S)(?= \S)")


class CachedTokenizer:
    """Ids of a text, joined from the ids of its pieces between spaces.

    ``ranks`` are the tokenizer's byte strings by id and give the same ids as
    the tokenizer itself, several times faster on short pieces.  The first
    ``CACHE_PIECES`` different pieces are encoded once and kept; later ones
    are encoded whenever they occur.  Texts that hold a special token's
    string go to the tokenizer whole.
    """

    def __init__(self, tokenizer_json: str):
        import tiktoken

        self.source, content = tokenizer_json, json.loads(tokenizer_json)
        self.special = [t["content"] for t in content["added_tokens"]]
        letters = byte_letters()
        ranks = {bytes(map(letters.__getitem__, t)): i for t, i in content["model"]["vocab"].items() if t not in self.special}
        self.ranked = tiktoken.Encoding("pieces", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.cache: dict[str, bytes] = {}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The tokenizer itself, loaded when a text first needs it."""
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.source)

    def code(self, piece: str) -> bytes:
        return array("i", self.ranked.encode_ordinary(piece)).tobytes()

    def encode(self, text: str) -> np.ndarray:
        if any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<i4")
        if LOOSE_SPACE.search(text):
            head, *rest = BOUNDARY.split(text)
            rest = [piece[1:] for piece in rest]
        else:
            head, *rest = text.split(" ")
        coded = list(map(self.cache.get, rest))
        if None in coded:
            for i, found in enumerate(coded):
                if found is None:
                    coded[i] = found = self.code(" " + rest[i])
                    if len(self.cache) < CACHE_PIECES:
                        self.cache[rest[i]] = found
        return np.frombuffer(self.code(head) + b"".join(coded), "<i4")


@lru_cache(maxsize=1)
def cached_tokenizer(tokenizer_json: str) -> CachedTokenizer:
    """One tokenizer for all tasks that a Python worker runs, with the pieces it has met."""
    return CachedTokenizer(tokenizer_json)


def byte_letters() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary: printable ones stand for themselves, others follow from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


def tokenize_documents(docs: DataFrame, tokenizer_json: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` (with the end id, as bytes) and the place of each document in its partition's stream."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer, part, at = cached_tokenizer(shared.value), TaskContext.get().partitionId(), 0
        for whole in batches:
            for start in range(0, len(whole), 256):
                batch = whole.slice(start, 256)
                ids = [np.append(tokenizer.encode(t or ""), END_ID).astype("<u4").tobytes() for t in batch.column(1).to_pylist()]
                offsets = np.concatenate(([0], np.cumsum([len(x) // ID_BYTES for x in ids])))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        pa.array(np.full(len(batch), part, np.int64)),
                        pa.array(at + offsets[:-1]),
                        pa.array(ids, pa.binary()),
                    ],
                    names=["doc_id", "_part", "_at", "ids"],
                )
                at += int(offsets[-1])
            release_memory()

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, _part long, _at long, ids binary")


def pack_documents(docs: DataFrame, tokenizer_json: str, window: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: ``doc_id``, ``start``, ``length``, ``ids``, ``doc_tokens``, ``sequence_id``, ``offset``.

    ``ids`` holds the piece as little-endian unsigned 32-bit numbers.  The
    pieces of a ``sequence_id`` fill it from ``offset`` 0 without gaps; every
    sequence but the last holds exactly ``window`` ids.  NULL text is empty
    and yields its end id alone; repeated rows are packed as often as they
    occur; an empty table gives no rows; other columns are ignored.
    """
    count = (F.octet_length("ids") / ID_BYTES).cast("long")
    tokens = written(tokenize_documents(docs, tokenizer_json, key, text), "token-ids")
    totals = tokens.groupBy("_part").agg(F.max(F.col("_at") + count).alias("_total"))
    # One row per partition of the input, so the running sum and its broadcast stay small.
    before = totals.select(
        "_part", (F.sum("_total").over(Window.orderBy("_part")) - F.col("_total")).alias("_before")
    )
    placed = tokens.join(F.broadcast(before), "_part").select(
        "doc_id", "ids", (F.col("_before") + F.col("_at")).alias("_first"), (F.col("_before") + F.col("_at") + count).alias("_end")
    )

    def piece(sequence: Column) -> Column:
        begin, end = F.greatest(sequence * window, "_first"), F.least((sequence + 1) * window, "_end")
        place = lambda x: (x * ID_BYTES).cast("int")
        return F.struct(
            (begin - F.col("_first")).alias("start"), (end - begin).alias("length"),
            F.substring("ids", place(begin - F.col("_first")) + 1, place(end - begin)).alias("ids"),
            (F.col("_end") - F.col("_first")).alias("doc_tokens"), sequence.alias("sequence_id"), (begin - sequence * window).alias("offset"),
        )

    windows = F.sequence(F.floor(F.col("_first") / window), F.floor((F.col("_end") - 1) / window))
    return placed.select("doc_id", F.inline(F.transform(windows, piece)))


def load_tokenizer(folder: str | None = None) -> str:
    """Text of the tokenizer file in ``folder``, by default the one named by ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def pack_corpus(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1024 ids; each piece with a checksum of its ids."""
    return pack_documents(read_table(spark, root, "documents"), load_tokenizer()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )

"""Exact removal of repeated passages by distributed prefix doubling.

A byte is removed when a string of ``THRESHOLD`` bytes that covers it also
starts earlier.  As in prefix doubling, positions are ranked by the bytes
that follow them, each rank made from the pair of a shorter rank and a later
one, and reranked at a greater length until they are unique or the threshold
is reached.  Three things keep this small:

* only sampled positions are ranked first: every string of ``THRESHOLD``
  bytes has an anchor that depends on its content alone, so equal strings
  have theirs at the same place and one row stands for some thirty positions;
* a rank names a class and need not order it, so doubling up to the length
  of one step happens where the text is, and Spark brings equal ranks together;
* a class that always occurs in the same surroundings is settled at once.
  Single positions are ranked only where the surroundings of a repeated
  string differ, that is, near the ends of repeated passages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendroll.llm.common import map_batches, read_table, release_memory, text_bytes, written
from lendroll.session import ship_package

THRESHOLD = 100
REACH = 64
GRAM = 8
SLICE = 1 << 16
#: Bytes of text whose anchors are settled together, which bounds the memory of a task.
BATCH_BYTES = 4 << 20
TEXTS_AT_ONCE = 256
#: Names a text: its key, or a fingerprint of the text where the key is NULL.
NAME = ["doc_id", "keyed"]


def mix(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    """One 64-bit fingerprint from two, in order."""
    x = a * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    x += b
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x


def double(rank: np.ndarray, length: int, wanted: int) -> np.ndarray:
    """Ranks of ``wanted`` bytes from each position, from ranks of ``length`` bytes: the pair of a rank and a later one."""
    return mix(rank[: len(rank) - wanted + length], rank[wanted - length :])


def window_ranks(data: np.ndarray) -> dict[int, np.ndarray]:
    """Ranks of the 8, 37 and 100 bytes that start at each position."""
    rank, length, out = data.astype(np.uint64) + np.uint64(1), 1, {}
    while length < 64:
        if length == 32:
            out[THRESHOLD - REACH + 1] = double(rank, length, THRESHOLD - REACH + 1)
        rank, length = double(rank, length, 2 * length), 2 * length
        if length == GRAM:
            out[GRAM] = rank
    out[THRESHOLD] = double(rank, length, THRESHOLD)
    return out


def anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchored intervals of the windows of ``THRESHOLD`` bytes in concatenated texts.

    ``ends`` are the ends of the texts.  The anchor of a window is the
    leftmost smallest gram among its first ``REACH``; equal windows have their
    anchor at the same place.  Returns, for each run of windows with one
    anchor: first window, number of windows, rank of the bytes that all
    windows with this anchor share, and rank of everything they cover.
    """
    parts = []
    for at in range(0, max(0, len(data) - THRESHOLD + 1), SLICE):
        ranks = window_ranks(data[at : at + SLICE + THRESHOLD - 1])
        n = len(ranks[THRESHOLD])
        low = (ranks[GRAM] & np.uint64(0xFFFFFFFFFFFE0000)) | np.arange(len(ranks[GRAM]), dtype=np.uint64)
        width = 1
        while width < REACH:
            low, width = np.minimum(low[:-width], low[width:]), 2 * width
        anchor = (low[:n] & np.uint64(0x1FFFF)).astype(np.int64)
        text = np.searchsorted(ends, np.arange(at, at + n), "right")
        valid = np.arange(at, at + n) + THRESHOLD <= ends[text]
        group = np.where(valid, anchor, -1)
        first = np.flatnonzero(np.diff(group, prepend=-2) | np.diff(text, prepend=-1))
        last = np.append(first[1:], n) - 1
        keep = valid[first]
        first, last = first[keep], last[keep]
        place = (anchor[first] - first) * REACH + last - first
        parts.append((first + at, last - first + 1, ranks[THRESHOLD - REACH + 1][anchor[first]], mix(mix(ranks[THRESHOLD][first], ranks[THRESHOLD][last]), place.astype(np.uint64))))
    return tuple(map(np.concatenate, zip(*parts, strict=True))) if parts else (np.zeros(0, np.int64),) * 4


def rank_anchors(texts: DataFrame) -> DataFrame:
    """``(doc_id, keyed, lo, n, core, whole, again)``: the anchored intervals of every text, see :func:`anchors`.

    Of equal intervals in ``BATCH_BYTES`` of text only the earliest competes
    with others.  The rest are marked ``again`` at once and get a core of their
    own, so a string with very many copies is dealt out evenly.  A repeated
    row is the same text at the same place, not a copy of it.
    """

    def run(batch: pa.RecordBatch) -> Iterator[dict[str, object]]:
        if not len(batch):
            return
        batch = batch.take(pc.sort_indices(batch, [("keyed", "ascending"), ("doc_id", "ascending")]))
        key, keyed = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
        batch = batch.filter(pa.array(np.append(True, (key[1:] != key[:-1]) | (keyed[1:] != keyed[:-1]))))
        sizes = pc.binary_length(batch.column(2)).to_numpy().astype(np.int64)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // BATCH_BYTES)) + 1
        for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)], strict=True):
            yield settle(batch.slice(start, stop - start))

    def settle(batch: pa.RecordBatch) -> dict[str, object]:
        parts = []
        for at in range(0, len(batch), 64):
            raw = batch.column(2).slice(at, 64).to_pylist()
            ends = np.cumsum([len(t) for t in raw])
            lo, n, core, whole = anchors(np.frombuffer(b"".join(raw), np.uint8), ends)
            text = np.searchsorted(ends, lo, "right")
            parts.append((text + at, lo - np.append(0, ends)[text], n.astype(np.int32), core.view(np.uint64), whole.view(np.uint64)))
        text, lo, n, core, whole = map(np.concatenate, zip(*parts, strict=True))
        keys, keyed = batch.column(0).to_numpy()[text], batch.column(1).to_numpy(zero_copy_only=False)[text]
        both = mix(core, whole)
        order = np.argsort(both, kind="stable")
        again = np.zeros(len(both), bool)
        again[order[1:]] = both[order[1:]] == both[order[:-1]]
        own = mix(keys.astype(np.int64).view(np.uint64), lo.astype(np.uint64))
        return {"doc_id": keys, "keyed": keyed, "lo": lo, "n": n, "core": np.where(again, own, core).view(np.int64), "whole": whole.view(np.int64), "again": again}

    return map_batches(texts, run, "doc_id long, keyed boolean, lo long, n int, core long, whole long, again boolean")


def rank_windows(texts: DataFrame) -> DataFrame:
    """``(rank, doc_id, keyed, lo)`` of every single window in the intervals ``at`` (arrays of ``lo`` and ``n``) of each text."""

    def run(batch: pa.RecordBatch) -> Iterator[dict[str, object]]:
        last = None
        for key, keyed, packed, at in zip(*batch.columns, strict=True):
            if (key, keyed) == last:  # a repeated row
                continue
            last = key, keyed
            data, out, at = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8), [], at.as_py()
            for lo, end in merged([(a["lo"], a["lo"] + a["n"]) for a in at]):
                for start in range(lo, end, SLICE):
                    stop = min(end, start + SLICE)
                    out.append((start, window_ranks(data[start : stop + THRESHOLD - 1])[THRESHOLD]))
            yield {
                "rank": np.concatenate([r for _, r in out]).view(np.int64),
                "doc_id": np.full(sum(len(r) for _, r in out), key.as_py()),
                "keyed": np.full(sum(len(r) for _, r in out), keyed.as_py()),
                "lo": np.concatenate([np.arange(a, a + len(r)) for a, r in out]),
            }

    return map_batches(texts, run, "rank long, doc_id long, keyed boolean, lo long")


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans ``[start, end)`` in order, with those that touch or overlap joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def repeated_windows(texts: DataFrame, placed: DataFrame) -> DataFrame:
    """``(doc_id, keyed, lo, n)``: runs of windows that also start earlier.

    ``texts`` has the columns of ``NAME`` and ``text`` as bytes; ``placed`` holds the same
    texts, compressed as ``packed``, partitioned by ``NAME``.
    """
    # Repeated rows tie in these orders, so none of them is later than another.
    core, whole = Window.partitionBy("core"), Window.partitionBy("core", "whole").orderBy("keyed", "doc_id", "lo")
    # One exchange serves both windows.  What has no equal leaves here.
    left = written(
        rank_anchors(texts)
        .withColumn("several", F.min("whole").over(core) < F.max("whole").over(core))
        .withColumn("again", F.col("again") | (F.rank().over(whole) > 1))
        .where("again OR several").select(*NAME, "lo", "n", "again"),
        "repeated-anchors",
    )
    later = left.where("again").select(*NAME, "lo", "n")
    # Where one core has several surroundings, single windows are compared; equal surroundings are there once.
    unsettled = left.where("NOT again").groupBy(*NAME).agg(F.collect_list(F.struct("lo", "n")).alias("at"))
    windows = rank_windows(placed.join(unsettled, NAME).select(*NAME, "packed", "at"))
    order = Window.partitionBy("rank").orderBy("keyed", "doc_id", "lo")
    again = windows.withColumn("nth", F.rank().over(order)).where("nth > 1").select(*NAME, "lo", F.lit(1).alias("n"))
    return later.union(again)


def compressed(text: Column) -> Column:
    """Texts as they travel between tasks."""

    @F.arrow_udf("binary")
    def compress(texts: pa.Array) -> pa.Array:
        press = zstandard.ZstdCompressor(3).compress
        packed = pa.array([press(t.as_py()) for t in texts], pa.binary())
        release_memory()
        return packed

    return compress(text)


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, keyed, packed, rest, spans)`` of every row: its name, its compressed UTF-8 bytes, its other columns as one, and the spans that repeat earlier text.

    A span is ``[lo, end)`` in bytes.  Earlier means a smaller ``key``, or an
    earlier start in the same text; strings are judged on the input, not on
    what is left of it.  NULL text is empty; texts shorter than ``THRESHOLD``
    bytes have no spans; rows that are equal in key and text count as one
    document and get the same spans; an empty table gives no rows.  ``key``
    must not stand for two different texts; rows with a NULL key come first, in a
    fixed order, and each different text among them is a document of its own.
    """
    ship_package(docs.sparkSession)
    rest = [F.col(c) for c in docs.columns if c not in (key, text)]
    known = F.col(key).cast("long")
    own = [F.coalesce(known, F.xxhash64(text_bytes(text))).alias("doc_id"), known.isNotNull().alias("keyed")]
    placed = docs.select(*own, compressed(text_bytes(text)).alias("packed"), *([F.struct(*rest).alias("rest")] if rest else [])).repartition(*NAME)
    found = repeated_windows(docs.select(*own, text_bytes(text).alias("text")), placed)
    span = F.struct("lo", (F.col("lo") + F.col("n") + THRESHOLD - 1).alias("end"))
    return placed.join(found.groupBy(*NAME).agg(F.collect_list(span).alias("spans")), NAME, "left")


def strip_repeats(text: bytes, spans: list[dict[str, int]] | None, characters: bool = False) -> tuple[bytes, list[tuple[int, int]]]:
    """What is left of a text, and its removed runs; with ``characters``, runs are cut back to whole characters."""
    runs = merged([(s["lo"], s["end"]) for s in spans or ()])
    if characters:
        whole = lambda i, step: next(j for j in count(i, step) if j in (0, len(text)) or text[j] & 0xC0 != 0x80)
        runs = [(a, b) for a, b in ((whole(a, 1), whole(b, -1)) for a, b in runs) if a < b]
    edges = [0, *(x for run in runs for x in run), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)), runs


REPORT = "struct<text: string, n_bytes: long, n_removed: long, n_spans: long, kept_sha256: string>"


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All columns of ``docs`` with repeated passages cut from ``text``, then ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256``.

    The text stays valid UTF-8 and keeps any character of which some bytes
    are not repeated; the counts and the digest are exact to the byte.
    Columns of ``docs`` named like a new one are replaced.  Other cases are
    as in :func:`repeated_spans`.
    """
    ship_package(docs.sparkSession)

    names = ("text", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string())

    def report(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for raw, found in zip(texts, spans, strict=True):
            whole, found = zstandard.decompress(raw.as_py()), found.as_py()
            kept, runs = strip_repeats(whole, found)
            legible = strip_repeats(whole, found, characters=True)[0].decode() if runs else whole.decode()
            out.append((legible, len(whole), len(whole) - len(kept), len(runs), hashlib.sha256(kept).hexdigest()))
        return pa.StructArray.from_arrays([pa.array([r[i] for r in out], kinds[i]) for i in range(5)], names)

    @F.arrow_udf(REPORT)
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        starts = range(0, max(1, len(texts)), TEXTS_AT_ONCE)
        reports = pa.concat_arrays([report(texts.slice(at, TEXTS_AT_ONCE), spans.slice(at, TEXTS_AT_ONCE)) for at in starts])
        release_memory()
        return reports

    spans = repeated_spans(docs, key, text)
    done = spans.withColumn("cut", cut("packed", "spans"))
    new = ("n_bytes", "n_removed", "n_spans", "kept_sha256")
    source = {key: F.when(F.col("keyed"), F.col("doc_id")), text: F.col("cut.text")}
    old = [source.get(c, F.col(f"rest.`{c}`")).alias(c) for c in docs.columns if c not in new]
    return done.select(*old, *[f"cut.{c}" for c in new])


def remove_corpus_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is removed from every document, with a digest of what is left."""
    return remove_repeats(read_table(spark, root, "documents").select("doc_id", "text")).drop("text")

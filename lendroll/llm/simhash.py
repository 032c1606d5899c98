"""SimHash near-duplicates with pigeonring filtering.

A fingerprint has 64 bits, cut into a ring of segments.  When two
fingerprints differ in at most ``distance`` bits, some segment starts a
chain whose cumulative differences stay within a proportional budget: none
in the first segment, at most one in the first two, and so on.  Chains of
two segments are looked up by an equi-join: one side brings its own bits,
the other every variant the budget allows.  Only what meets there is
compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendroll.llm.common import map_batches, read_table, text_bytes, words
from lendroll.llm.components import connected_components
from lendroll.session import checkpoint

SHINGLE = 4
DISTANCE = 4
BITS = 64
SEED = 42


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """SimHash of a text's word shingles: a bit is set when more than half of their hashes set it.

    A text of fewer words is one shingle; a text without words has 0.
    """
    tokens = words(text)
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    n = max(1, len(tokens) - shingle + 1)
    hashed = xxhash.xxh64_intdigest
    last = ends[min(shingle, len(tokens)) - 1 :]
    hashes = np.array([hashed(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), last.tolist(), strict=True)], "<u8")
    counts = np.zeros(BITS, np.int64)
    for at in range(0, n, 4096):
        counts += np.unpackbits(hashes[at : at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * counts > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, fp)``: the fingerprint of each row's whole text as a signed long."""

    def run(batch: pa.RecordBatch) -> Iterator[dict[str, object]]:
        found = np.array([fingerprint(t, shingle) for t in batch.column(1).to_pylist()], np.uint64)
        yield {"doc_id": batch.column(0), "fp": found.view(np.int64)}

    return map_batches(docs.select(F.col(key).cast("long").alias("doc_id"), text_bytes(text).alias("text")), run, "doc_id long, fp long")


def ring(distance: int) -> list[tuple[int, int]]:
    """(first bit, width) of the ``distance + 1`` segments of the ring."""
    edges = np.linspace(0, BITS, distance + 2).round().astype(int).tolist()
    return [(a, b - a) for a, b in zip(edges, edges[1:], strict=False)]


def _mask(segment: tuple[int, int]) -> int:
    bits = ((1 << segment[1]) - 1) << segment[0]
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def chain_variants(distance: int, chain: int) -> list[list[int]]:
    """For each start of a chain, the bit patterns in which two fingerprints may differ there.

    Over the first ``n`` segments of the chain at most ``n * distance / segments`` bits differ.
    """
    segments = ring(distance)
    out = []
    for start in range(len(segments)):
        patterns = [(0, 0)]
        for n in range(1, chain + 1):
            at, width = segments[(start + n - 1) % len(segments)]
            budget = n * distance // len(segments)
            patterns = [
                (bits | sum(1 << (at + i) for i in flips), used + k)
                for bits, used in patterns for k in range(budget - used + 1) for flips in combinations(range(width), k)
            ]
        out.append([b - (1 << BITS) if b >> (BITS - 1) else b for b, _ in patterns])
    return out


def near_fingerprints(distinct: DataFrame, distance: int = DISTANCE, chain: int = 2) -> DataFrame:
    """Links ``(a, b)`` between different fingerprints at most ``distance`` bits apart; ``distinct`` has one ``fp`` a row."""
    segments, variants = ring(distance), chain_variants(distance, chain)

    def entries(start: int, patterns: list[int]) -> Column:
        mask = 0
        for n in range(chain):
            mask |= _mask(segments[(start + n) % len(segments)])
        own = F.col("fp").bitwiseAND(F.lit(mask))
        return F.transform(
            F.array(*[F.lit(v) for v in patterns]),
            lambda flips: F.struct(F.lit(start).cast("byte").alias("start"), own.bitwiseXOR(flips).alias("bits")),
        )

    def keys(side: list[list[int]]) -> Column:
        return F.explode(F.concat(*[entries(start, patterns) for start, patterns in enumerate(side)]))

    own = distinct.select(F.col("fp").alias("a"), keys([[0]] * len(segments)).alias("k")).select("a", "k.*")
    reach = distinct.select(F.col("fp").alias("b"), keys(variants).alias("k")).select("b", "k.*")
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return own.join(reach, ["start", "bits"]).where((F.col("a") != F.col("b")) & (apart <= distance)).select("a", "b")


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, fp, component_id)`` of every row: rows linked by near fingerprints share a component.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links
    of at most ``distance`` bits.  Equal fingerprints are one class and are
    compared once, however many rows hold them.  NULL and wordless texts have
    fingerprint 0 and link like any other; repeated rows fall into one
    component; an empty table gives no rows; other columns are ignored.
    """
    marked = checkpoint(fingerprints(docs, shingle, key, text))
    classes = checkpoint(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(near_fingerprints(classes.select("fp"), distance))
    members = groups.join(classes, groups.node == classes.fp).select("fp", "component", "first_id")
    lowest = members.groupBy("component").agg(F.min("first_id").alias("lowest"))
    linked = members.join(lowest, "component").select("fp", "lowest")
    named = classes.join(linked, "fp", "left").select("fp", F.coalesce("lowest", "first_id").alias("component_id"))
    return marked.join(named, "fp").select("doc_id", "fp", "component_id")


def group_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate component and fingerprint of every document."""
    return near_duplicate_groups(read_table(spark, root, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )

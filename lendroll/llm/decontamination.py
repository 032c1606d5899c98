"""Benchmark decontamination: BM25 retrieval with block-max bounds, then an overlap check.

The test items are the indexed side, in parts of bounded size; every passage
of every document is a query.  An item's impacts are divided by the score it
would get from its own text, so one threshold suits all items.  Upper bounds
for blocks of items rule out most of the index before anything is scored;
items that reach the threshold are confirmed by the word shingles of their
question and of their answer.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendroll.llm.common import read_table, release_memory, text_bytes
from lendroll.session import ship_package

K1, B = 1.2, 0.75
BLOCK = 16
FREQUENT = 0.04
SHORTEST_STRIDE = 64
THRESHOLD = 0.75
TEXTS_AT_ONCE = 64
SHINGLE = 5
OVERLAP = 0.8
PART_ITEMS = 5_000
SENTENCE = re.compile(rb"(?<=[.?!])\s+")
WORD = re.compile(r"[^\W_]+")


def words(text: bytes | None) -> list[bytes]:
    """Case-folded runs of letters and digits: punctuation glued to a word does not change it."""
    return " ".join(WORD.findall(text.decode(errors="replace"))).casefold().encode().split() if text else []


def shingles(tokens: list[bytes], n: int = SHINGLE) -> set[bytes]:
    """Space-joined runs of ``n`` words; a shorter text is one run."""
    return {b" ".join(tokens[i : i + n]) for i in range(max(1, len(tokens) - n + 1))} if tokens else set()


def question_and_answer(text: bytes) -> tuple[list[bytes], list[bytes]]:
    """Words of an item before its last sentence that has any, and of that sentence; a single sentence is both."""
    *question, answer = filter(None, map(words, SENTENCE.split(text)))
    return list(chain.from_iterable(question)) or answer, answer


class ItemIndex:
    """Inverted index of test items with the highest impact of every term in every block of items."""

    def __init__(self, items: list[tuple[int, bytes]]):
        items = sorted((i, t) for i, t in items if words(t))
        self.ids = [i for i, _ in items]
        self.parts = [tuple(map(shingles, question_and_answer(t))) for _, t in items]
        counts = [Counter(words(t)) for _, t in items]
        self.lengths = np.array([c.total() for c in counts])
        self.stride = int(max(SHORTEST_STRIDE, self.lengths.max(initial=0)))
        self.terms = {w: n for n, w in enumerate(sorted(set().union(*counts)))} if items else {}
        term = np.array([self.terms[w] for c in counts for w in c], np.int64)
        item = np.repeat(np.arange(len(items)), [len(c) for c in counts])
        tf = np.array([n for c in counts for n in c.values()], float)
        df = np.bincount(term, minlength=len(self.terms))
        idf = np.log(1 + (len(items) - df + 0.5) / (df + 0.5))
        norm = K1 * (1 - B + B * self.lengths / self.lengths.mean()) if items else self.lengths
        impact = idf[term] * tf * (K1 + 1) / (tf + norm[item])
        impact /= np.bincount(item, impact, len(items))[item]
        order = np.lexsort((item, term))
        self.item, self.impact = item[order], impact[order]
        self.starts = np.searchsorted(term[order], np.arange(len(self.terms) + 1))
        # One entry for each term and block, with its highest impact.
        code = term[order] * (len(items) // BLOCK + 1) + self.item // BLOCK
        first = np.flatnonzero(np.diff(code, prepend=-1))
        self.block, self.bound = self.item[first] // BLOCK, np.maximum.reduceat(self.impact, first) if len(first) else self.impact
        self.block_starts = np.searchsorted(term[order][first], np.arange(len(self.terms) + 1))
        # What the frequent terms can add to any item is set aside once; only rarer terms are then summed.
        frequent = df > FREQUENT * len(items)
        most = np.maximum.reduceat(self.impact, self.starts[:-1]) if items else self.impact
        self.most = np.where(frequent, 0.0, most)
        self.set_aside = np.bincount(item, impact * frequent[term], len(items)).max(initial=0)

    @staticmethod
    def spread(starts: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the lists of all ``terms``, and which term each position belongs to."""
        counts = starts[terms + 1] - starts[terms]
        owner = np.repeat(np.arange(len(terms)), counts)
        return np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[terms][owner], owner

    def retrieve(self, texts: list[list[bytes]]) -> list[tuple[int, int, int, float]]:
        """(text, passage, item, score) of every item that reaches the threshold in a passage.

        A passage has two strides of words and starts every stride, so each
        item lies whole in one.  The passages of all texts are numbered on.
        """
        lengths = np.array([len(t) for t in texts])
        halves = lengths // self.stride + 2  # an empty one after each text keeps texts apart
        base = np.cumsum(halves) - halves
        found = np.fromiter(map(self.terms.get, chain.from_iterable(texts), repeat(-1)), np.int64, lengths.sum())
        half = (np.arange(len(found)) - np.repeat(np.cumsum(lengths) - lengths, lengths)) // self.stride + np.repeat(base, lengths)
        half, term = half[found >= 0], found[found >= 0]
        if not len(term):
            return []
        sums = np.bincount(half + 1, self.most[term], halves.sum() + 1)
        hopeful = sums[:-1] + sums[1:] >= THRESHOLD - self.set_aside  # passage p covers halves p - 1 and p
        here, next_one = hopeful[half], hopeful[half + 1]
        pair = np.unique(np.concatenate((half[here] * len(self.terms) + term[here], (half[next_one] + 1) * len(self.terms) + term[next_one])))
        passage, term = pair // len(self.terms), pair % len(self.terms)
        blocks = len(self.ids) // BLOCK + 1
        where, owner = self.spread(self.block_starts, term)
        bounds = np.bincount(passage[owner] * blocks + self.block[where], self.bound[where], len(hopeful) * blocks) >= THRESHOLD
        keep = bounds.reshape(-1, blocks).any(axis=1)[passage]
        passage, term = passage[keep], term[keep]
        where, owner = self.spread(self.starts, term)
        keep = bounds[passage[owner] * blocks + self.item[where] // BLOCK]
        where, owner = where[keep], owner[keep]
        hits, hit = np.unique(passage[owner] * len(self.ids) + self.item[where], return_inverse=True)
        score = np.bincount(hit, self.impact[where], len(hits))
        hits, score = hits[score >= THRESHOLD], score[score >= THRESHOLD]
        text = np.searchsorted(base, hits // max(1, len(self.ids)), "right") - 1
        return list(zip(text.tolist(), (hits // max(1, len(self.ids)) - base[text]).tolist(), (hits % max(1, len(self.ids))).tolist(), score.tolist(), strict=True))

    def matches(self, texts: list[bytes]) -> list[tuple[int, int, float, float, float]]:
        """(text, item id, score, question overlap, answer overlap) of the confirmed items, each once a text with its best passage."""
        tokens, best = [words(t) for t in texts], {}
        for text, passage, item, score in self.retrieve(tokens) if self.ids else []:
            near = tokens[text][max(0, (passage - 2) * self.stride) : (passage + 2) * self.stride]
            question, answer = (self.covered(part, near) for part in self.parts[item])
            if question >= OVERLAP and answer >= OVERLAP:
                best[text, item] = max(best.get((text, item), (0.0,)), (score, question, answer))
        return [(t, self.ids[i], *found) for (t, i), found in sorted(best.items())]

    @staticmethod
    def covered(part: set[bytes], near: list[bytes]) -> float:
        """Share of an item's shingles among the words near a passage; a part shorter than a shingle is looked up as it is."""
        n = next(iter(part)).count(b" ") + 1 if len(part) == 1 else SHINGLE
        return len(part & shingles(near, n)) / len(part)


MATCHES = "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>"


def benchmark_matches(items: DataFrame, text: str | Column = "text", item_key: str = "item_id", item_text: str = "text") -> Column:
    """Array of the test items found in a text, each with its score and overlaps; empty for NULL and wordless texts.

    ``score`` is the BM25 score of the best passage relative to the item's
    own text.  Case and punctuation do not count.  Items without letters and
    digits match nothing; repeated items are all reported.  The items are
    indexed in parts of ``PART_ITEMS``, each sent to the tasks by itself, so a
    broadcast is bounded however large the benchmark.
    """
    session = items.sparkSession
    ship_package(session)
    known = items.select(F.col(item_key).cast("long").alias("id"), text_bytes(item_text).alias("text"))
    parts = max(1, -(-known.count() // PART_ITEMS))

    def search(part: int) -> Column:
        chosen = known.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part)
        shared = session.sparkContext.broadcast(ItemIndex([(r.id, bytes(r.text)) for r in chosen.collect()]))

        @F.arrow_udf(MATCHES)
        def matches(texts: pa.Array) -> pa.Array:
            out: list[list[tuple]] = [[] for _ in range(len(texts))]
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                for row, *found in shared.value.matches(texts.slice(at, TEXTS_AT_ONCE).to_pylist()):
                    out[at + row].append(dict(zip(("item_id", "score", "question_overlap", "answer_overlap"), found, strict=True)))
            number = pa.float64()
            answer = pa.array(out, pa.list_(pa.struct([("item_id", pa.int64()), ("score", number), ("question_overlap", number), ("answer_overlap", number)])))
            release_memory()
            return answer

        return matches(text_bytes(text))

    return F.concat(*[search(part) for part in range(parts)])


def find_contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document and test item found in it: ``doc_id``, ``item_id``, ``score`` and both overlaps.

    Repeated documents are reported as often as they occur; an empty table
    gives no rows; other columns are ignored.
    """
    found = docs.select(F.col(key).cast("long").alias("doc_id"), benchmark_matches(items, text).alias("found"))
    return found.select("doc_id", F.explode("found").alias("match")).select("doc_id", "match.*")


def find_corpus_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))

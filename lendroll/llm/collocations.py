"""Phrase collocation mining after Toivonen.

A sample of the documents proposes phrases: those that are frequent there.  A
pass over all documents then counts exactly the proposed phrases and their
negative border, which are the phrases whose parts were proposed but which
were not proposed themselves.  Where a phrase of the border turns out to be
frequent, longer phrases around it may have been missed; a further pass counts
those, until nothing frequent is left whose extensions were not counted.

The proposed phrases travel as a bitmap of bounded size.  Where it errs it
admits a phrase too many, which is then counted and found to be rare, so
results are exact at every size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendroll.llm.common import lookup, map_batches, read_table, written

LONGEST = 5
LEAST = 100
SCALE = 1000
BEST = 2000
#: One document in ``SAMPLE`` proposes phrases that occur at least ``PROPOSED`` times in the sample.
SAMPLE, PROPOSED = 16, 3
#: Text bytes whose phrases are counted together before they leave the task.
CHUNK = 4 << 20
#: The largest bitmap of phrases: 16 MB.
MAX_BITS = 1 << 27
NO_LANGUAGE = "und"

#: Letters A-Z in lower case, tabs as spaces, and every character that ends a piece as a full stop.
FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"." * 9)
MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hash(lang: str, word: bytes) -> int:
    return xxhash.xxh64_intdigest(word, seed=xxhash.xxh32_intdigest(lang))


def extended(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hash of a phrase with one more word, from the hashes of both."""
    mixed = phrase * MIX + word
    return mixed ^ (mixed >> np.uint64(29))


def slots(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two places of each hash in a bitmap of ``bits`` bits, a power of two."""
    spread = hashes * MIX
    return (spread >> np.uint64(20)) & np.uint64(bits - 1), ((hashes ^ (spread >> np.uint64(33))) * MIX >> np.uint64(17)) & np.uint64(bits - 1)


class PhraseSet:
    """A bitmap that holds every phrase put in, and few others."""

    def __init__(self, words: np.ndarray):
        self.words = words

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for at in slots(hashes, 64 * len(self.words)):
            found &= (self.words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1
        return found

    @classmethod
    def of(cls, phrases: DataFrame) -> PhraseSet:
        """From rows ``(lang, phrase)``; only the bitmap reaches the driver."""
        bits = int(min(MAX_BITS, max(1 << 10, 1 << (16 * phrases.count()).bit_length())))

        def marks(batch: pa.RecordBatch) -> Iterator[dict[str, object]]:
            hashes = np.zeros(len(batch), np.uint64)
            for i, (lang, phrase) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)):
                first, *rest = (np.array([word_hash(lang, w)], np.uint64) for w in phrase.encode().split(b" "))
                for word in rest:
                    first = extended(first, word)
                hashes[i] = first[0]
            at = np.concatenate(slots(hashes, bits))
            yield {"word": (at >> np.uint64(6)).astype(np.int64), "mask": (np.uint64(1) << (at & np.uint64(63))).view(np.int64)}

        set_bits = map_batches(phrases.select("lang", "phrase"), marks, "word long, mask long").groupBy("word").agg(F.expr("bit_or(mask)").alias("mask")).toArrow()
        words = np.zeros(bits // 64, np.uint64)
        words[set_bits["word"].to_numpy()] = set_bits["mask"].to_numpy().view(np.uint64)
        return cls(words)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of each value, where each number is first seen, and how often."""
    codes, found = pd.factorize(values)
    first = np.zeros(len(found), np.int64)
    first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
    return codes, first, np.bincount(codes, minlength=len(found))


def count_chunk(
    texts: list[tuple[str, bytes]], proposed: PhraseSet | None, counted: PhraseSet | None, longest: int
) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray]]:
    """``(language, phrase, occurrences)`` of the phrases in ``texts`` that this pass has to count.

    A phrase is looked at if both phrases one word shorter inside it may be
    frequent.  ``counted`` is the set that an earlier pass went by: what it
    admitted is not counted again.  Without ``proposed`` everything counts.
    Words are numbered, and a phrase is its first part's number with its last
    word's, so no two phrases are ever taken for one.
    """
    numbers: dict[str, dict[bytes, int]] = {}
    words, langs, stream, totals = [""], [""], [], dict.fromkeys((lang for lang, _ in texts), 0)
    hashes = [0]
    for lang, text in texts:
        known = numbers.setdefault(lang, {b".": 0})
        tokens = text.translate(FOLDED).replace(b".", b" . ").split()
        for word in set(tokens).difference(known):
            known[word] = len(words)
            words.append(word.decode("utf-8", "replace"))
            langs.append(lang)
            hashes.append(word_hash(lang, word))
        stream += [np.fromiter(map(known.__getitem__, tokens), np.int64, len(tokens)), np.zeros(1, np.int64)]
        totals[lang] += np.count_nonzero(stream[-2])
    ids, word_hashes = np.concatenate(stream), np.array(hashes, np.uint64)
    words, langs = pa.array(words, pa.string()), pa.array(langs, pa.string())
    if counted is None:
        yield pa.array(list(totals), pa.string()), pa.array([""] * len(totals)), np.array(list(totals.values()))

    # Phrases of the present length: where they begin, which one it is there, and what is known of each.
    places = np.flatnonzero(ids)
    which, first, times = distinct(ids[places])
    last = ids[places][first]
    phrases, spoken, phrase_hashes = words.take(pa.array(last)), langs.take(pa.array(last)), word_hashes[last]
    earlier = np.full(len(first), counted is not None)
    for length in range(1, longest + 1):
        if not earlier.all():
            new = pa.array(~earlier)
            yield spoken.filter(new), phrases.filter(new), times[~earlier]
        if length == longest or not len(places):
            return
        possible = np.ones(len(first), bool) if proposed is None else proposed.holds(phrase_hashes)
        if counted is not None:
            possible |= ~earlier
            admitted = earlier & counted.holds(phrase_hashes)
        number = np.full(len(ids) + 1, -1, np.int64)
        number[places] = np.where(possible[which], which, -1)
        places = places[(number[places] >= 0) & (number[places + 1] >= 0)]
        which, first, times = distinct(number[places] * len(words) + ids[places + length])
        left, right, last = number[places][first], number[places + 1][first], ids[places + length][first]
        earlier = np.zeros(len(first), bool) if counted is None else admitted[left] & admitted[right]
        phrases = pc.binary_join_element_wise(phrases.take(pa.array(left)), words.take(pa.array(last)), " ")
        spoken, phrase_hashes = spoken.take(pa.array(left)), extended(phrase_hashes[left], word_hashes[last])


def count_phrases(
    texts: DataFrame, least: int, longest: int, proposed: PhraseSet | None = None, counted: PhraseSet | None = None
) -> DataFrame:
    """``(lang, phrase, n)`` of all phrases of the pass with ``n >= least``, and each language's total under the empty phrase."""
    session = texts.sparkSession.sparkContext
    sets = session.broadcast((proposed and proposed.words, counted and counted.words))
    schema = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = [None if words is None else PhraseSet(words) for words in sets.value]
        for chunk in chunks(batches):
            for lang, phrase, n in count_chunk(chunk, *asked, longest):
                for at in range(0, len(n), 1 << 16):
                    part = slice(at, at + (1 << 16))
                    yield pa.RecordBatch.from_arrays([lang[part], phrase[part], pa.array(n[part], pa.int64())], schema=schema)
            pa.default_memory_pool().release_unused()

    found = texts.mapInArrow(run, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return found.where((F.col("n") >= least) | (F.col("phrase") == ""))


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[str, bytes]]]:
    """Texts with their language, about ``CHUNK`` bytes at a time."""
    held, size = [], 0
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1), strict=True):
            held.append((lang.as_py(), text.as_py()))
            size += len(held[-1][1])
            if size >= CHUNK:
                yield held
                held, size = [], 0
    if held:
        yield held


def frequent_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """``(lang, phrase, n)``: every phrase of up to ``longest`` words that occurs ``least`` times, and the totals under ``''``."""
    spoken = F.coalesce(F.col(lang).cast("string"), F.lit(NO_LANGUAGE)).alias("lang")
    texts = docs.select(spoken, F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary").alias("text"), F.xxhash64(key, text).alias("_draw"))
    sample = texts.where(F.pmod("_draw", F.lit(SAMPLE)) == 0).drop("_draw")
    texts = texts.drop("_draw")
    words = F.col("phrase") != ""
    guess = written(count_phrases(sample, min(PROPOSED, least), longest).where(words), "proposed-phrases")
    proposed = PhraseSet.of(guess)
    found = written(count_phrases(texts, least, longest, proposed), "counted-phrases")
    missed = found.where(words & (F.size(F.split("phrase", " ")) < longest)).join(guess, ["lang", "phrase"], "left_anti")
    if missed.isEmpty():
        return found
    # What this pass meets for the first time counts as possibly frequent, so it covers all extensions at once.
    return written(found.union(count_phrases(texts, least, longest, PhraseSet.of(found.where(words)), proposed)), "frequent-phrases")


def collocations(
    docs: DataFrame, least: int = LEAST, longest: int = LONGEST, best: int = BEST, key: str = "doc_id", text: str = "text", lang: str = "lang"
) -> DataFrame:
    """``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``: each language's ``best`` phrases of two words and more.

    ``a`` counts the phrase, ``n`` all words of the language.  A phrase is
    split after the word where its parts ``l`` and ``r`` explain it best, and
    scores ``floor(1000 a n / (l r))``.  A phrase that always occurs inside a
    longer one is left out.  NULL text is empty, NULL language is ``und``;
    repeated rows count as often as they occur; ties go by count, then by
    phrase; an empty table gives no rows.  Other columns are ignored.
    """
    found = frequent_phrases(docs, least, longest, key, text, lang)
    totals = found.where("phrase = ''").select("lang", F.col("n").alias("total"))
    counts = found.where("phrase <> ''").withColumn("words", F.split("phrase", " "))
    phrases = counts.where(F.size("words") > 1)
    # A longer phrase that holds this one contains one that is longer by one word and at least as frequent.
    inside = phrases.where(F.size("words") > 2).select(
        "lang", F.explode(F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)"))).alias("words"), F.col("n").alias("outer")
    ).groupBy("lang", F.array_join("words", " ").alias("phrase")).agg(F.max("outer").alias("outer"))
    own = phrases.join(inside, ["lang", "phrase"], "left").where("outer IS NULL OR outer < n")
    cuts = own.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k",
        F.array_join(F.expr("slice(words, 1, k)"), " ").alias("first"), F.array_join(F.expr("slice(words, k + 1, size(words) - k)"), " ").alias("rest"),
    )
    parts = written(lookup(written(cuts, "phrase-cuts"), counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"]), "first-parts")
    parts = lookup(parts, counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    # One row per language.
    scored = parts.join(F.broadcast(totals), "lang").withColumn(
        "score", F.expr(f"(CAST(a AS DECIMAL(18,0)) * CAST(total AS DECIMAL(18,0)) * {SCALE}) DIV (CAST(l AS DECIMAL(18,0)) * CAST(r AS DECIMAL(18,0)))")
    )
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r", "total")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("cut.total").alias("n"), "cut.score"
    )


def mine_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 leading phrases of every language in the corpus."""
    return collocations(read_table(spark, root, "documents"))

"""From raw documents to training sequences, in five stages.

Every stage takes ``(spark, docs, root)`` and returns what it keeps, in the
columns of ``docs`` except for the last, which returns packed sequences.
``root`` holds the tables ``labels`` and ``benchmark``.  Between stages the
result is written and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendroll.llm import decontamination, packing, quality, simhash, suffix_dedup
from lendroll.llm.common import read_table, written


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.train_on_folds(docs, read_table(spark, root, "labels"))
    return docs.where(quality.quality_score(model) >= quality.THRESHOLD)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group, once if its row is repeated.

    Documents without an id name no group: they all stay, equal texts once.
    """
    kept = simhash.near_duplicate_groups(docs).where("doc_id = component_id").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return named.union(docs.where("doc_id IS NULL").dropDuplicates(["text"]).select(*named.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents without the passages that an earlier one has; those with nothing left go."""
    cut = suffix_dedup.remove_repeats(docs)
    left = cut.where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no test item."""
    return docs.where(F.size(decontamination.benchmark_matches(read_table(spark, root, "benchmark"))) == 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents as pieces of sequences of 1024 token ids."""
    return packing.pack_documents(docs, packing.load_tokenizer())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("repeated-passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages applied to the table ``documents`` under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)

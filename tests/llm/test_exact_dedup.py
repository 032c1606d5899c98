"""Exact deduplication against a dictionary of normalised texts, and against SQL on a copy of the tables with odd rows."""

import hashlib
import re

import duckdb
import pytest

from lendroll.llm import exact_dedup
from tests.support import assert_frames_match, sf, spark_pdf

SCHEMA = "doc_id long, text string, lang string, row double, name string, place int"


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0d]+", " ", text or ""), []).append(doc_id)
    return sorted(
        (i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    )


@pytest.mark.parametrize("parts", [1, 6])
def test_equals_normalised_texts(spark, parts):
    long = "".join(f"é{i} " for i in range(9000))
    texts = ["a b", "a  b", "a\n\tb", " a b", "a b ", "ab", "", None, " ", "\n", "A b", "a b", "x" * 1024, "x" * 1025, "x" * 2048, "x" * 3072]
    # Texts that differ in one late block only, and one that is the beginning of another.
    texts += [long, long, long[:-2] + "!", "!" + long[1:], long[: 7 * 1024], long[: 8 * 1024]] + ["common"] * 40
    rows = [(3 * i + 1, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, None, 0.5, "n", 1) for i, t in rows], SCHEMA).repartition(parts)
    got = exact_dedup.exact_duplicates(docs)
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, got.collect())) == expected(rows)


def test_repeated_rows_null_keys_and_no_rows(spark):
    rows = [(2, "t"), (2, "t"), (None, "t"), (None, "u"), (None, "u")]
    got = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in got) == [
        ("2", "2", 3, False), ("2", "2", 3, True), ("None", "2", 3, False), ("None", "None", 2, False), ("None", "None", 2, True),
    ]
    assert exact_dedup.exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_names_tell_values_apart(spark):
    """One value holds half of the rows, so it is numbered apart from the others."""
    rows = [(i, 0, f"v{i % 500}" if i % 2 else "often") for i in range(3000)]
    hashed = exact_dedup.hashed(spark.createDataFrame(rows, "row long, place int, value string"), "value", "test")
    named = exact_dedup.integer_names(hashed, "value", "test").collect()
    values = {r: v for r, _, v in rows}
    assert len({(values[r.row], r.name) for r in named}) == len({r.name for r in named}) == len(set(values.values()))


def test_equals_sql(spark):
    duckdb.sql(f"CREATE OR REPLACE VIEW documents AS SELECT * FROM '{sf('odd')}/documents.parquet'")
    want = duckdb.sql(exact_dedup.EXACT_DUPLICATES_SQL).df()
    columns = ["doc_id", "keep_id", "group_size", "text_sha256"]
    got = spark_pdf(exact_dedup.deduplicate_corpus(spark, sf("odd")))
    assert_frames_match(got[columns], want[columns])

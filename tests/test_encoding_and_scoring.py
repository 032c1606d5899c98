"""Text codes of any number of values, and scoring a CSV file with a saved model."""

import tempfile

import pytest
from pyspark.sql import functions as F

from lendroll.jobs.portfolio import score_portfolio
from lendroll.operators import encoding
from lendroll.plans import training
from lendroll.sources import write_csv


def test_codes_of_a_column_with_many_values(spark):
    n = 100_000
    df = spark.range(n).select(
        "id", F.concat(F.lit("v"), F.lpad(((F.col("id") * 7919) % n).cast("string"), 6, "0")).alias("many"),
        F.element_at(F.array(F.lit("b"), F.lit(None), F.lit("a")), (F.col("id") % 3 + 1).cast("int")).alias("few"), F.lit(None).cast("string").alias("none"),
    )
    columns = ["many", "few", "none"]
    by_value = encoding.category_codes(df, columns)
    wrong = by_value.where((F.col("many") != F.col("id") * 7919 % n) | (F.col("few") != F.when(F.col("id") % 3 == 0, 1).otherwise(0)) | F.col("none").isNotNull())
    assert by_value.count() == n and wrong.count() == 0 and by_value.where("few IS NULL").count() == n // 3
    by_place = encoding.factorize(df, columns, "id")
    assert by_place.where("many = id AND none = -1 AND few = CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN -1 ELSE 1 END").count() == n


def test_codes_of_no_rows(spark):
    assert encoding.label_encode(spark.createDataFrame([], "id long, t string"), ["t"]).count() == 0


@pytest.mark.parametrize("kind", ["logistic", "boosted_trees"])
def test_a_saved_model_scores_a_csv_file_row_by_row(spark, kind):
    # Made-up applicants; the file has another column order, a column too many and one too few.
    df = spark.range(200).select(
        F.col("id").alias("SK_ID_CURR"), (F.col("id") % 7).cast("double").alias("a"), F.when(F.col("id") % 5 > 0, F.col("id") % 11).cast("double").alias("b"),
        F.element_at(F.array(F.lit("x, y"), F.lit(None), F.lit("z")), (F.col("id") % 3 + 1).cast("int")).alias("t"), (F.col("id") % 7 > 3).cast("int").alias("TARGET"),
    )
    folder = tempfile.mkdtemp(prefix="portfolio-test-")
    training.fit(df, kind, ["a", "b"], ["t"], "SK_ID_CURR", "TARGET", maxIter=5).save(f"{folder}/model")
    write_csv(df.select("t", F.lit("more").alias("extra"), "SK_ID_CURR", "a"), f"{folder}/batch")
    got = {r.SK_ID_CURR: r for r in score_portfolio(spark, f"{folder}/batch", f"{folder}/model", f"{folder}/out").collect()}
    want = training.TrainedModel.load(spark, f"{folder}/model").score(df.withColumn("b", F.lit(0.0))).collect()
    assert len(got) == 200
    for r in want:
        assert got[r.SK_ID_CURR].probability == pytest.approx(r.probability) and got[r.SK_ID_CURR].predicted == r.predicted
        assert r.probability == pytest.approx(1 / (1 + 2.718281828459045 ** -r.margin))
    write_csv(df.where("SK_ID_CURR = 17").select("SK_ID_CURR", "a", "t"), f"{folder}/one")
    assert score_portfolio(spark, f"{folder}/one", f"{folder}/model").first().probability == pytest.approx(got[17].probability)
    assert spark.read.json(f"{folder}/out/summary").count() > 0

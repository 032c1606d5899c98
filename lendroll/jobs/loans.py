"""Loan histories: status moves between months, loans in arrears, and earlier loans as training examples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendroll.session import output_dir
from lendroll.sources import read_table

#: Money is added up in thousandths, exactly.
MONEY = "decimal(20,3)"


def roll_rates(months: DataFrame) -> DataFrame:
    """``from_status``, ``to_status``, ``n_moves``, ``share_pct`` of credits with a status in two months in a row.

    Copies of a month count once, and a gap in a credit's months gives no
    move across it.  Every credit is read in its own order, after one shuffle.
    """
    credit = Window.partitionBy("SK_ID_BUREAU").orderBy("MONTHS_BALANCE")
    next_month = F.first("STATUS").over(credit.rangeBetween(1, 1))
    copy = F.lag("MONTHS_BALANCE").over(credit).eqNullSafe(F.col("MONTHS_BALANCE"))
    moves = months.select(F.col("STATUS").alias("from_status"), next_month.alias("to_status"), copy.alias("_copy")).where("to_status IS NOT NULL AND NOT _copy")
    counts = moves.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("n_moves"))
    share = 100 * F.col("n_moves") / F.sum("n_moves").over(Window.partitionBy("from_status"))
    return counts.withColumn("share_pct", share)


def bureau_roll_rates(spark: SparkSession, root: str) -> DataFrame:
    """How credits at other lenders move between payment statuses from one month to the next."""
    return roll_rates(read_table(spark, root, "bureau_balance"))


def loans_in_arrears(payments: DataFrame) -> DataFrame:
    """``SK_ID_PREV``, ``SK_ID_CURR``, ``arrears``, ``days_overdue`` of loans paid less than was due before day 0.

    Rows equal in every column count once.  An instalment paid in parts is due
    once, on its earliest day with its largest amount.  Payments cover a
    loan's instalments in order of their due days, whichever they were booked on.
    """
    loan = ["SK_ID_PREV", "SK_ID_CURR"]
    rows = payments.distinct()
    instalments = rows.groupBy(*loan, "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER").agg(
        F.min("DAYS_INSTALMENT").alias("day"), F.max("AMT_INSTALMENT").cast(MONEY).alias("due"),
        F.sum(F.when(F.col("DAYS_ENTRY_PAYMENT") < 0, F.col("AMT_PAYMENT").cast(MONEY))).alias("paid"),
    )
    due = F.when(F.col("day") < 0, F.col("due"))
    days = instalments.groupBy(*loan, "day").agg(F.sum(due).alias("due"), F.sum("paid").alias("paid"))
    whole = Window.partitionBy(*loan)
    so_far = days.select(
        *loan, "day", "due", F.sum("due").over(whole.orderBy("day")).alias("_until"),
        F.coalesce(F.sum("paid").over(whole), F.lit(0)).alias("_paid"),
    )
    open_day = F.min(F.when((F.col("_until") > F.col("_paid")) & (F.col("due") > 0), F.col("day")))
    left = so_far.groupBy(*loan).agg((F.max("_until") - F.max("_paid")).alias("arrears"), open_day.alias("_day"))
    return left.where("arrears > 0").select(*loan, F.col("arrears").cast("double").alias("arrears"), (-F.col("_day")).cast("double").alias("days_overdue"))


def find_loans_in_arrears(spark: SparkSession, root: str) -> DataFrame:
    """Earlier loans on which an applicant is behind on the day of the new application."""
    return loans_in_arrears(read_table(spark, root, "installments_payments"))


def past_loan_examples(loans: DataFrame, credits: DataFrame, payments: DataFrame) -> DataFrame:
    """Approved loans with payments: how late they were paid, and what was known of the applicant before the decision.

    History is summed up per applicant and day first, so an applicant who owns
    many loans and payments is no longer than one with a row on every day.
    Running sums up to the day before a decision then give its history.
    """
    event = lambda rows, day, **sums: rows.where(F.col(day).isNotNull()).groupBy("SK_ID_CURR", F.col(day).alias("day")).agg(*[v.alias(k) for k, v in sums.items()])
    n, count = F.count(F.lit(1)), lambda c: F.count_if(c)
    closed = credits.withColumn("_closed", F.when(F.col("DAYS_ENDDATE_FACT").isNotNull(), F.greatest("DAYS_CREDIT", "DAYS_ENDDATE_FACT")))
    late: Column = F.col("DAYS_ENTRY_PAYMENT") > F.col("DAYS_INSTALMENT")
    events = [
        event(loans, "DAYS_DECISION", applications=n, refused=count(F.col("NAME_CONTRACT_STATUS") == "Refused")),
        event(credits, "DAYS_CREDIT", credits=n, credit_sum=F.sum("AMT_CREDIT_SUM")),
        event(closed, "_closed", closed=n),
        event(payments, "DAYS_ENTRY_PAYMENT", payments=n, late=count(late)),
    ]
    history = events[0]
    for other in events[1:]:
        history = history.unionByName(other, allowMissingColumns=True)
    known = [c for c in history.columns if c not in ("SK_ID_CURR", "day")]
    days = history.groupBy("SK_ID_CURR", "day").agg(*[F.sum(c).alias(c) for c in known])
    earlier = Window.partitionBy("SK_ID_CURR").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("SK_ID_CURR", F.col("day").alias("DAYS_DECISION"), *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in known])

    approved = loans.where(F.col("NAME_CONTRACT_STATUS") == "Approved").select("SK_ID_PREV", "SK_ID_CURR", "DAYS_DECISION", "NAME_CONTRACT_TYPE", "AMT_APPLICATION")
    own = payments.select("SK_ID_PREV", F.col("SK_ID_CURR").alias("_payer"), "DAYS_ENTRY_PAYMENT", "DAYS_INSTALMENT")
    mine = (F.col("_payer") == F.col("SK_ID_CURR")) & (F.col("DAYS_ENTRY_PAYMENT") < F.col("DAYS_DECISION"))
    outcomes = approved.select("SK_ID_PREV", "SK_ID_CURR", "DAYS_DECISION").join(own, "SK_ID_PREV").groupBy("SK_ID_PREV").agg(
        F.max(F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")).alias("worst_days_late"), count(mine).alias("_own"), count(mine & late).alias("_own_late")
    )
    others, others_late = F.col("payments") - F.col("_own"), F.col("late") - F.col("_own_late")
    return approved.join(outcomes, "SK_ID_PREV").join(before, ["SK_ID_CURR", "DAYS_DECISION"]).select(
        "SK_ID_PREV", "SK_ID_CURR", "DAYS_DECISION", "NAME_CONTRACT_TYPE", "AMT_APPLICATION", "worst_days_late",
        F.col("applications").alias("n_applications"), F.col("refused").alias("n_refused"), F.col("credits").alias("n_credits"),
        F.col("credit_sum").cast("double").alias("credit_sum"), (F.col("credits") - F.col("closed")).alias("n_open_credits"),
        others.alias("n_payments"), F.try_divide(others_late.cast("double"), others).alias("late_share"),
    )


def build_past_loan_examples(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The example table, written under ``out`` in place of any earlier one."""
    names = ("previous_application", "bureau", "installments_payments")
    out = (out or output_dir(spark, "past-loans")) + "/examples.parquet"
    past_loan_examples(*(read_table(spark, root, n) for n in names)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)

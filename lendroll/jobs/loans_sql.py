"""Reference SQL (DuckDB dialect) of the loan history jobs."""

BUREAU_ROLL_RATES_SQL = """
WITH months AS (SELECT DISTINCT SK_ID_BUREAU, MONTHS_BALANCE, STATUS FROM bureau_balance),
moves AS (
  SELECT a.STATUS AS from_status, b.STATUS AS to_status, count(*) AS n_moves
  FROM months a JOIN months b ON a.SK_ID_BUREAU = b.SK_ID_BUREAU AND b.MONTHS_BALANCE = a.MONTHS_BALANCE + 1
  GROUP BY ALL
)
SELECT *, 100.0 * n_moves / sum(n_moves) OVER (PARTITION BY from_status) AS share_pct FROM moves
"""

FIND_LOANS_IN_ARREARS_SQL = """
WITH rows AS (SELECT DISTINCT * FROM installments_payments),
instalments AS (
  SELECT SK_ID_PREV, SK_ID_CURR, min(DAYS_INSTALMENT) AS day, max(AMT_INSTALMENT)::DECIMAL(20, 3) AS due
  FROM rows GROUP BY SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER HAVING day < 0
),
paid AS (
  SELECT SK_ID_PREV, SK_ID_CURR, sum(AMT_PAYMENT::DECIMAL(20, 3)) AS paid FROM rows WHERE DAYS_ENTRY_PAYMENT < 0 GROUP BY ALL
),
covered AS (
  SELECT i.*, coalesce(paid, 0) AS paid, sum(due) OVER (PARTITION BY i.SK_ID_PREV, i.SK_ID_CURR ORDER BY day) AS until
  FROM instalments i LEFT JOIN paid p ON i.SK_ID_PREV = p.SK_ID_PREV AND i.SK_ID_CURR = p.SK_ID_CURR
)
SELECT SK_ID_PREV, SK_ID_CURR, (sum(due) - max(paid))::DOUBLE AS arrears, -min(day) FILTER (until > paid AND due > 0) AS days_overdue
FROM covered GROUP BY SK_ID_PREV, SK_ID_CURR HAVING sum(due) > max(paid)
"""

BUILD_PAST_LOAN_EXAMPLES_SQL = """
WITH loans AS (
  SELECT SK_ID_PREV, SK_ID_CURR, DAYS_DECISION, NAME_CONTRACT_TYPE, AMT_APPLICATION
  FROM previous_application WHERE NAME_CONTRACT_STATUS = 'Approved' AND SK_ID_PREV IN (SELECT SK_ID_PREV FROM installments_payments)
),
outcome AS (SELECT SK_ID_PREV, max(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT) AS worst_days_late FROM installments_payments GROUP BY SK_ID_PREV),
applications AS (
  SELECT l.SK_ID_PREV, count(*) AS n_applications, count(*) FILTER (NAME_CONTRACT_STATUS = 'Refused') AS n_refused
  FROM loans l JOIN previous_application p ON p.SK_ID_CURR = l.SK_ID_CURR AND p.DAYS_DECISION < l.DAYS_DECISION GROUP BY l.SK_ID_PREV
),
credits AS (
  SELECT l.SK_ID_PREV, count(*) AS n_credits, sum(AMT_CREDIT_SUM) AS credit_sum,
         count(*) FILTER (DAYS_ENDDATE_FACT IS NULL OR DAYS_ENDDATE_FACT >= l.DAYS_DECISION) AS n_open_credits
  FROM loans l JOIN bureau b ON b.SK_ID_CURR = l.SK_ID_CURR AND b.DAYS_CREDIT < l.DAYS_DECISION GROUP BY l.SK_ID_PREV
),
payments AS (
  SELECT l.SK_ID_PREV, count(*) AS n_payments, avg((DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT)::INT) AS late_share
  FROM loans l JOIN installments_payments i
    ON i.SK_ID_CURR = l.SK_ID_CURR AND i.SK_ID_PREV <> l.SK_ID_PREV AND i.DAYS_ENTRY_PAYMENT < l.DAYS_DECISION GROUP BY l.SK_ID_PREV
)
SELECT l.*, worst_days_late, coalesce(n_applications, 0) AS n_applications, coalesce(n_refused, 0) AS n_refused, coalesce(n_credits, 0) AS n_credits,
       coalesce(credit_sum, 0) AS credit_sum, coalesce(n_open_credits, 0) AS n_open_credits, coalesce(n_payments, 0) AS n_payments, late_share
FROM loans l JOIN outcome USING (SK_ID_PREV) LEFT JOIN applications USING (SK_ID_PREV) LEFT JOIN credits USING (SK_ID_PREV) LEFT JOIN payments USING (SK_ID_PREV)
"""

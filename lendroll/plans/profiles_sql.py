"""Reference SQL (DuckDB dialect) for the per-applicant profiles.

Each statement computes a profile the plain way -- derive, filter each
slice, group, and left-join the slices back -- so that it checks the fused
single-aggregation plan of :mod:`lendroll.plans.profiles` independently.
Tables are referenced by their source names.
"""

from __future__ import annotations

from lendroll.plans.profiles import INS_SPEC, POS_SPEC


def _ieee(a: str, b: str) -> str:
    return (
        f"CASE WHEN ({b}) <> 0 THEN ({a}) / ({b}) WHEN ({b}) = 0 AND ({a}) > 0 THEN 'inf'::DOUBLE "
        f"WHEN ({b}) = 0 AND ({a}) < 0 THEN '-inf'::DOUBLE END"
    )


def _fn(fn: str, col: str) -> str:
    return {
        "count": f"count({col})",
        "mean": f"avg({col})",
        "min": f"min({col})",
        "max": f"max({col})",
        "sum": f"coalesce(sum({col}), 0)",
        "nunique": f"count(DISTINCT {col})",
    }[fn]


def _cast(fn: str, expr: str, integral: set[str], col: str) -> str:
    if fn in ("count", "nunique"):
        return f"CAST({expr} AS BIGINT)"
    if fn == "sum":
        return f"CAST({expr} AS {'BIGINT' if col in integral else 'DOUBLE'})"
    return expr


def _slice(spec, prefix: str, source: str, where: str | None, integral: set[str]) -> tuple[str, list[str]]:
    names, exprs = [], []
    for col, fns in spec:
        for fn in fns:
            name = f"{prefix}{col}_{fn.upper()}"
            names.append(name)
            exprs.append(f"{_cast(fn, _fn(fn, col), integral, col)} AS {name}")
    cond = "SK_ID_CURR IS NOT NULL" + (f" AND ({where})" if where else "")
    sql = f"SELECT SK_ID_CURR, {', '.join(exprs)} FROM {source} WHERE {cond} GROUP BY SK_ID_CURR"
    return sql, names


def _two_slices(
    derive: str, spec, p_all: str, p_recent: str, recent: str, integral: set[str], scrub: tuple[str, ...]
) -> str:
    """Lifetime and recent slices, each grouped on its own, left-joined; ``scrub`` columns lose infinities."""
    a_sql, a_names = _slice(spec, p_all, "d", None, integral)
    r_sql, r_names = _slice(spec, p_recent, "d", recent, integral)

    def out(alias, n):
        x = f"{alias}.{n}"
        if any(n.startswith(f"{p}{c}_") for p in (p_all, p_recent) for c in scrub):
            return f"CASE WHEN isinf({x}) OR isnan({x}) THEN NULL ELSE {x} END AS {n}"
        return f"{x} AS {n}"

    cols = [out("a", n) for n in a_names] + [out("r", n) for n in r_names]
    return (
        f"WITH d AS ({derive}), a AS ({a_sql}), r AS ({r_sql}) "
        f"SELECT a.SK_ID_CURR, {', '.join(cols)} FROM a LEFT JOIN r ON a.SK_ID_CURR = r.SK_ID_CURR"
    )


POS_PROFILE_SQL = _two_slices(
    "SELECT *, CASE WHEN SK_DPD > 0 THEN 1 ELSE 0 END AS POS_IS_DPD, "
    "CASE WHEN SK_DPD > 0 AND SK_DPD < 120 THEN 1 ELSE 0 END AS POS_IS_DPD_UNDER_120, "
    "CASE WHEN SK_DPD >= 120 THEN 1 ELSE 0 END AS POS_IS_DPD_OVER_120 FROM pos_cash_balance",
    POS_SPEC,
    "POS_",
    "POS_M20",
    "MONTHS_BALANCE > -20",
    {"SK_DPD", "POS_IS_DPD", "POS_IS_DPD_UNDER_120", "POS_IS_DPD_OVER_120"},
    scrub=(),
)

INSTALLMENT_PROFILE_SQL = _two_slices(
    "SELECT SK_ID_CURR, NUM_INSTALMENT_VERSION, DAYS_ENTRY_PAYMENT, DAYS_INSTALMENT, AMT_INSTALMENT, AMT_PAYMENT, "
    "AMT_INSTALMENT - AMT_PAYMENT AS AMT_DIFF, "
    f"{_ieee('AMT_PAYMENT + 1', 'AMT_INSTALMENT + 1')} AS AMT_RATIO, "
    "DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT AS SK_DPD, "
    "CASE WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT > 0 THEN 1 ELSE 0 END AS INS_IS_DPD, "
    "CASE WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT > 0 AND DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT < 120 "
    "THEN 1 ELSE 0 END AS INS_IS_DPD_UNDER_120, "
    "CASE WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT >= 120 THEN 1 ELSE 0 END AS INS_IS_DPD_OVER_120 "
    "FROM installments_payments",
    INS_SPEC,
    "INS_",
    "INS_D365",
    "DAYS_ENTRY_PAYMENT >= -365",
    {"INS_IS_DPD", "INS_IS_DPD_UNDER_120", "INS_IS_DPD_OVER_120"},
    scrub=("AMT_RATIO",),
)

BUREAU_BALANCE_PROFILE_SQL = """
WITH m AS (
  SELECT b.SK_ID_CURR, bb.MONTHS_BALANCE,
         CASE WHEN bb.STATUS IN ('1','2','3','4','5') THEN 1 ELSE 0 END AS dpd,
         CASE WHEN bb.STATUS = '5' THEN 1 ELSE 0 END AS dpd120
  FROM bureau_balance bb JOIN bureau b ON bb.SK_ID_BUREAU = b.SK_ID_BUREAU
  WHERE b.SK_ID_CURR IS NOT NULL
)
SELECT SK_ID_CURR,
       CAST(count(*) AS BIGINT) AS BUREAU_BAL_SK_ID_CURR_COUNT,
       min(MONTHS_BALANCE) AS BUREAU_BAL_MONTHS_BALANCE_MIN,
       max(MONTHS_BALANCE) AS BUREAU_BAL_MONTHS_BALANCE_MAX,
       avg(MONTHS_BALANCE) AS BUREAU_BAL_MONTHS_BALANCE_MEAN,
       avg(dpd) AS BUREAU_BAL_BUREAU_BAL_IS_DPD_MEAN,
       CAST(sum(dpd) AS BIGINT) AS BUREAU_BAL_BUREAU_BAL_IS_DPD_SUM,
       avg(dpd120) AS BUREAU_BAL_BUREAU_BAL_IS_DPD_OVER120_MEAN,
       CAST(sum(dpd120) AS BIGINT) AS BUREAU_BAL_BUREAU_BAL_IS_DPD_OVER120_SUM
FROM m GROUP BY SK_ID_CURR
"""

PREVIOUS_STATUS_COUNTS_SQL = """
SELECT SK_ID_CURR,
       CAST(sum(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN 1 ELSE 0 END) AS BIGINT) AS PREV_APPROVED_COUNT,
       CAST(sum(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN 1 ELSE 0 END) AS BIGINT) AS PREV_REFUSED_COUNT
FROM previous_application
WHERE NAME_CONTRACT_STATUS IN ('Approved', 'Refused') AND SK_ID_CURR IS NOT NULL
GROUP BY SK_ID_CURR
"""

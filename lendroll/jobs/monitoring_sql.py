"""Reference SQL (DuckDB dialect) of the monitoring jobs."""

_LINK = """
SELECT '{child}' AS child, '{column}' AS link_column, '{parent}' AS parent,
       (SELECT count(*) FROM {child}) AS n_rows,
       (SELECT count(*) FROM {child} c WHERE NOT EXISTS (SELECT 1 FROM {source} p WHERE p.{column} = c.{column})) AS n_orphan_rows,
       (SELECT count(DISTINCT {column}) FROM {child} c WHERE NOT EXISTS (SELECT 1 FROM {source} p WHERE p.{column} = c.{column})) AS n_orphan_keys,
       (SELECT count(DISTINCT {column}) FROM {source} p WHERE NOT EXISTS (SELECT 1 FROM {child} c WHERE p.{column} = c.{column})) AS n_childless_parents
"""
_APPLICANTS = "(SELECT SK_ID_CURR FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test)"

CHECK_TABLE_LINKS_SQL = "UNION ALL".join(
    _LINK.format(child=child, column=column, parent=parent, source=source)
    for child, column, parent, source in [
        *[(c, "SK_ID_CURR", "applications", _APPLICANTS) for c in (
            "previous_application", "bureau", "pos_cash_balance", "installments_payments", "credit_card_balance")],
        *[(c, "SK_ID_PREV", "previous_application", "previous_application") for c in (
            "pos_cash_balance", "installments_payments", "credit_card_balance")],
        ("bureau_balance", "SK_ID_BUREAU", "bureau", "bureau"),
    ]
)

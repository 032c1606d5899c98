"""Declared schemas of the lender's tables.

``TABLE_SCHEMAS`` lists every column a table is expected to carry, with its
Spark type.  ``REQUIRED`` is the subset the feature and profiling jobs read;
a table missing one of those, or holding it under an incompatible type, is
rejected before anything is written.  Columns outside the declaration pass
through untouched.
"""

from __future__ import annotations

APPLICATION_COLUMNS = [
    ("SK_ID_CURR", "bigint"),
    ("TARGET", "int"),
    ("NAME_CONTRACT_TYPE", "string"),
    ("CODE_GENDER", "string"),
    ("FLAG_OWN_CAR", "string"),
    ("AMT_INCOME_TOTAL", "double"),
    ("AMT_CREDIT", "double"),
    ("AMT_ANNUITY", "double"),
    ("AMT_GOODS_PRICE", "double"),
    ("NAME_EDUCATION_TYPE", "string"),
    ("NAME_FAMILY_STATUS", "string"),
    ("DAYS_BIRTH", "double"),
    ("DAYS_EMPLOYED", "double"),
    ("OWN_CAR_AGE", "double"),
    ("CNT_FAM_MEMBERS", "double"),
    ("ORGANIZATION_TYPE", "string"),
    ("EXT_SOURCE_1", "double"),
    ("EXT_SOURCE_2", "double"),
    ("EXT_SOURCE_3", "double"),
]

TABLE_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "application_train": APPLICATION_COLUMNS,
    "application_test": [c for c in APPLICATION_COLUMNS if c[0] != "TARGET"],
    "previous_application": [
        ("SK_ID_PREV", "bigint"),
        ("SK_ID_CURR", "bigint"),
        ("NAME_CONTRACT_TYPE", "string"),
        ("NAME_CONTRACT_STATUS", "string"),
        ("AMT_ANNUITY", "double"),
        ("AMT_APPLICATION", "double"),
        ("AMT_CREDIT", "double"),
        ("AMT_DOWN_PAYMENT", "double"),
        ("RATE_DOWN_PAYMENT", "double"),
        ("AMT_GOODS_PRICE", "double"),
        ("CNT_PAYMENT", "double"),
        ("DAYS_DECISION", "double"),
        ("DAYS_FIRST_DRAWING", "double"),
        ("DAYS_FIRST_DUE", "double"),
        ("DAYS_LAST_DUE_1ST_VERSION", "double"),
        ("DAYS_LAST_DUE", "double"),
        ("DAYS_TERMINATION", "double"),
    ],
    "bureau": [
        ("SK_ID_BUREAU", "bigint"),
        ("SK_ID_CURR", "bigint"),
        ("CREDIT_ACTIVE", "string"),
        ("CREDIT_CURRENCY", "string"),
        ("DAYS_CREDIT", "double"),
        ("CREDIT_DAY_OVERDUE", "double"),
        ("DAYS_CREDIT_ENDDATE", "double"),
        ("DAYS_ENDDATE_FACT", "double"),
        ("AMT_CREDIT_MAX_OVERDUE", "double"),
        ("CNT_CREDIT_PROLONG", "bigint"),
        ("AMT_CREDIT_SUM", "double"),
        ("AMT_CREDIT_SUM_DEBT", "double"),
        ("AMT_CREDIT_SUM_LIMIT", "double"),
        ("AMT_CREDIT_SUM_OVERDUE", "double"),
        ("CREDIT_TYPE", "string"),
        ("DAYS_CREDIT_UPDATE", "double"),
        ("AMT_ANNUITY", "double"),
    ],
    "bureau_balance": [
        ("SK_ID_BUREAU", "bigint"),
        ("MONTHS_BALANCE", "bigint"),
        ("STATUS", "string"),
    ],
    "pos_cash_balance": [
        ("SK_ID_PREV", "bigint"),
        ("SK_ID_CURR", "bigint"),
        ("MONTHS_BALANCE", "bigint"),
        ("CNT_INSTALMENT", "double"),
        ("CNT_INSTALMENT_FUTURE", "double"),
        ("NAME_CONTRACT_STATUS", "string"),
        ("SK_DPD", "bigint"),
        ("SK_DPD_DEF", "bigint"),
    ],
    "installments_payments": [
        ("SK_ID_PREV", "bigint"),
        ("SK_ID_CURR", "bigint"),
        ("NUM_INSTALMENT_VERSION", "double"),
        ("NUM_INSTALMENT_NUMBER", "double"),
        ("DAYS_INSTALMENT", "double"),
        ("DAYS_ENTRY_PAYMENT", "double"),
        ("AMT_INSTALMENT", "double"),
        ("AMT_PAYMENT", "double"),
    ],
    "credit_card_balance": [
        ("SK_ID_PREV", "bigint"),
        ("SK_ID_CURR", "bigint"),
        ("MONTHS_BALANCE", "bigint"),
        ("AMT_BALANCE", "double"),
        ("AMT_CREDIT_LIMIT_ACTUAL", "double"),
        ("AMT_DRAWINGS_ATM_CURRENT", "double"),
        ("AMT_DRAWINGS_CURRENT", "double"),
        ("AMT_DRAWINGS_OTHER_CURRENT", "double"),
        ("AMT_DRAWINGS_POS_CURRENT", "double"),
        ("AMT_INST_MIN_REGULARITY", "double"),
        ("AMT_PAYMENT_CURRENT", "double"),
        ("AMT_PAYMENT_TOTAL_CURRENT", "double"),
        ("AMT_RECEIVABLE_PRINCIPAL", "double"),
        ("AMT_TOTAL_RECEIVABLE", "double"),
        ("CNT_DRAWINGS_ATM_CURRENT", "double"),
        ("CNT_DRAWINGS_CURRENT", "bigint"),
        ("CNT_DRAWINGS_POS_CURRENT", "double"),
        ("NAME_CONTRACT_STATUS", "string"),
        ("SK_DPD", "bigint"),
        ("SK_DPD_DEF", "bigint"),
    ],
    "card_statements": [
        ("ID", "bigint"),
        ("LIMIT_BAL", "double"),
        ("SEX", "int"),
        ("EDUCATION", "int"),
        ("MARRIAGE", "int"),
        ("AGE", "int"),
        ("PAY_0", "int"),
        ("PAY_2", "int"),
        ("PAY_3", "int"),
        ("PAY_4", "int"),
        ("PAY_5", "int"),
        ("PAY_6", "int"),
        *[(f"BILL_AMT{i}", "double") for i in range(1, 7)],
        *[(f"PAY_AMT{i}", "double") for i in range(1, 7)],
        ("DEFAULT_PAYMENT_NEXT_MONTH", "int"),
    ],
}

# Columns the feature, profiling and scoring jobs read from each table.
REQUIRED: dict[str, list[str]] = {
    "application_train": [c for c, _ in APPLICATION_COLUMNS],
    "application_test": [c for c, _ in APPLICATION_COLUMNS if c != "TARGET"],
    "previous_application": [
        "SK_ID_PREV", "SK_ID_CURR", "NAME_CONTRACT_STATUS", "AMT_ANNUITY", "AMT_APPLICATION",
        "AMT_CREDIT", "AMT_DOWN_PAYMENT", "RATE_DOWN_PAYMENT", "AMT_GOODS_PRICE", "CNT_PAYMENT",
        "DAYS_DECISION", "DAYS_FIRST_DRAWING", "DAYS_FIRST_DUE", "DAYS_LAST_DUE_1ST_VERSION",
        "DAYS_LAST_DUE", "DAYS_TERMINATION",
    ],
    "bureau": [
        "SK_ID_BUREAU", "SK_ID_CURR", "CREDIT_ACTIVE", "DAYS_CREDIT", "CREDIT_DAY_OVERDUE",
        "DAYS_CREDIT_ENDDATE", "DAYS_ENDDATE_FACT", "AMT_CREDIT_MAX_OVERDUE", "AMT_CREDIT_SUM",
        "AMT_CREDIT_SUM_DEBT", "AMT_CREDIT_SUM_OVERDUE", "AMT_ANNUITY",
    ],
    "bureau_balance": ["SK_ID_BUREAU", "MONTHS_BALANCE", "STATUS"],
    "pos_cash_balance": ["SK_ID_CURR", "MONTHS_BALANCE", "SK_DPD", "CNT_INSTALMENT", "CNT_INSTALMENT_FUTURE"],
    "installments_payments": [
        "SK_ID_CURR", "NUM_INSTALMENT_VERSION", "DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT",
        "AMT_INSTALMENT", "AMT_PAYMENT",
    ],
    "credit_card_balance": [
        "SK_ID_CURR", "MONTHS_BALANCE", "SK_DPD", "AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL",
        "AMT_DRAWINGS_ATM_CURRENT", "AMT_DRAWINGS_CURRENT", "AMT_DRAWINGS_POS_CURRENT",
        "AMT_INST_MIN_REGULARITY", "AMT_PAYMENT_TOTAL_CURRENT", "AMT_TOTAL_RECEIVABLE",
        "CNT_DRAWINGS_ATM_CURRENT", "CNT_DRAWINGS_CURRENT", "CNT_DRAWINGS_POS_CURRENT",
    ],
    "card_statements": [c for c, _ in TABLE_SCHEMAS["card_statements"]],
}

# The eight source tables of the lending feature jobs, in load order.
LENDING_TABLES = [
    "application_train",
    "application_test",
    "previous_application",
    "bureau",
    "bureau_balance",
    "pos_cash_balance",
    "installments_payments",
    "credit_card_balance",
]

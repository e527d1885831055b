"""Table schemas, column contracts and shared type constants."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
"""Money as stored in every input table."""

MONEY_SUM = T.DecimalType(28, 2)
"""Money totals: wide enough for sums over very large ledgers."""

MASTER_MONEY_COLUMNS = ("original_debt", "amount_paid", "cost_to_acquire")
LEDGER_MONEY_COLUMNS = MASTER_MONEY_COLUMNS + ("remaining_balance", "net_profit")

# Column contracts: (column, type word). "integer" and "numeric" accept any
# number type, "character" a string, "Date" a date and "logical" a boolean.
MASTER_LEDGER_CONTRACT = (
    ("debtor_id", "integer"),
    ("debtor_name", "character"),
    ("billing_month", "Date"),
    ("original_debt", "numeric"),
    ("amount_paid", "numeric"),
    ("cost_to_acquire", "numeric"),
)

RISK_REGISTRY_CONTRACT = (
    ("debtor_id", "integer"),
    ("is_blacklisted", "logical"),
    ("has_external_debts", "logical"),
)

DEBTOR_LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("debtor_id", T.LongType()),
        T.StructField("debtor_name", T.StringType()),
        T.StructField("billing_month", T.DateType()),
        T.StructField("original_debt", MONEY),
        T.StructField("amount_paid", MONEY),
        T.StructField("cost_to_acquire", MONEY),
        T.StructField("received_at", T.TimestampType()),
    ]
)

MASTER_LEDGER_SCHEMA = T.StructType(DEBTOR_LEDGER_SCHEMA.fields[:6])

RISK_REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("debtor_id", T.LongType()),
        T.StructField("is_blacklisted", T.BooleanType()),
        T.StructField("has_external_debts", T.BooleanType()),
    ]
)

BANK_RECOVERIES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("expected_recovery_amount", MONEY),
        T.StructField("actual_recovery_amount", MONEY),
        T.StructField("recovery_strategy", T.StringType()),
        T.StructField("age", T.IntegerType()),
    ]
)

COLLECTION_ACCOUNTS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("outstanding_amount", MONEY),
        T.StructField("loan_amount", MONEY),
        T.StructField("risk_level", T.StringType()),
        T.StructField("days_past_due", T.IntegerType()),
        T.StructField("payment_status", T.StringType()),
    ]
)

INVOICE_DELAYS_SCHEMA = T.StructType(
    [
        T.StructField("invoice_id", T.LongType()),
        T.StructField("cust_num", T.LongType()),
        T.StructField("invoice_date", T.DateType()),
        T.StructField("due_date", T.DateType()),
        T.StructField("amount", MONEY),
        T.StructField("days_overdue_delay", T.IntegerType()),
        T.StructField("delay_flag", T.IntegerType()),
    ]
)

BANK_LOANS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("outstanding_balance", MONEY),
        T.StructField("loan_amount", MONEY),
        T.StructField("days_past_due", T.IntegerType()),
        T.StructField("loan_status", T.StringType()),
    ]
)

PORTFOLIO_QUESTIONS_SCHEMA = T.StructType(
    [
        T.StructField("question_id", T.LongType()),
        T.StructField("asked_at", T.TimestampType()),
        T.StructField("question", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "debtor_ledger": DEBTOR_LEDGER_SCHEMA,
    "risk_registry": RISK_REGISTRY_SCHEMA,
    "new_accounts": MASTER_LEDGER_SCHEMA,
    "bank_recoveries": BANK_RECOVERIES_SCHEMA,
    "collection_accounts": COLLECTION_ACCOUNTS_SCHEMA,
    "invoice_delays": INVOICE_DELAYS_SCHEMA,
    "bank_loans": BANK_LOANS_SCHEMA,
    "portfolio_questions": PORTFOLIO_QUESTIONS_SCHEMA,
}

UNIFIED_LEDGER_COLUMNS = (
    "debtor_id",
    "debtor_name",
    "billing_month",
    "original_debt",
    "amount_paid",
    "cost_to_acquire",
    "is_blacklisted",
    "has_external_debts",
    "remaining_balance",
    "net_profit",
    "days_past_due",
    "critical_alert",
    "risk_tier",
)

MODELING_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("record_id", T.StringType()),
        T.StructField("outcome_repaid", T.IntegerType()),
        T.StructField("balance_amount", MONEY),
        T.StructField("debt_ratio", T.DoubleType()),
        T.StructField("days_past_due", T.IntegerType()),
        T.StructField("risk_flag", T.IntegerType()),
    ]
)

MODELING_COLUMNS = tuple(f.name for f in MODELING_SCHEMA.fields)

"""What successive records show: money collected between ledger deliveries, and customers' payment histories.

Both reports look back in time along one account or customer, and one of
these may hold a large share of all rows. Rows are therefore first reduced
to one per key and day; only these daily rows, of which a key has no more
than there are days, are put in order within a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.columns import money_sum

SECONDS_PER_DAY = 86400


def utc_day(moment: str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(moment)) / SECONDS_PER_DAY).cast("int"))


def cash_collected_by_month(ledger: DataFrame) -> DataFrame:
    """Money collected and reversed per UTC month of receipt.

    A payment is the change of an account's ``amount_paid`` from one version
    to the next; versions without an amount are passed over, and repeated
    deliveries count once. An account's first version has no payment, as it
    is unknown when that money came in. Months without any change are absent.
    """
    versions = (
        ledger.where(F.col("amount_paid").isNotNull())
        .groupBy("debtor_id", "received_at")
        .agg(F.any_value("amount_paid").alias("paid"))
        .withColumn("day", utc_day("received_at"))
    )
    in_day = Window.partitionBy("debtor_id", "day").orderBy("received_at")
    within_days = versions.select("day", (F.col("paid") - F.lag("paid").over(in_day)).alias("payment"))

    daily = versions.groupBy("debtor_id", "day").agg(
        F.min_by("paid", "received_at").alias("first"), F.max_by("paid", "received_at").alias("last")
    )
    by_day = Window.partitionBy("debtor_id").orderBy("day")
    between_days = daily.select("day", (F.col("first") - F.lag("last").over(by_day)).alias("payment"))

    payment = F.col("payment")
    return (
        within_days.unionByName(between_days)
        .where(payment != 0)
        .groupBy(F.trunc("day", "month").alias("month"))
        .agg(
            F.count_if(payment > 0).alias("n_payments"),
            money_sum(F.when(payment > 0, payment)).alias("collected"),
            F.count_if(payment < 0).alias("n_reversals"),
            money_sum(F.when(payment < 0, -payment)).alias("reversed"),
        )
    )


def invoice_payment_history(invoices: DataFrame) -> DataFrame:
    """Per invoice, how many of its customer's other invoices were due before its date, and how many were paid late.

    Only what was known on the invoice date counts: invoices due earlier
    whose ``delay_flag`` is set either way. Repeated rows count once.
    """
    known = F.col("due_date").isNotNull() & F.col("delay_flag").isNotNull()
    late = (F.col("delay_flag") != 0).cast("long")
    invoices = invoices.select("invoice_id", "cust_num", "invoice_date", "due_date", "delay_flag").dropDuplicates(
        ["invoice_id"]
    )
    fell_due = invoices.where(known).select(
        "cust_num", F.col("due_date").alias("day"), F.lit(1).alias("due"), late.alias("late")
    )
    asked = invoices.select("cust_num", F.col("invoice_date").alias("day"), F.lit(0).alias("due"), F.lit(0).alias("late"))
    earlier = Window.partitionBy("cust_num").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        fell_due.unionByName(asked)
        .groupBy("cust_num", "day")
        .agg(F.sum("due").alias("due"), F.sum("late").alias("late"))
        .select(
            "cust_num",
            F.col("day").alias("invoice_date"),
            F.coalesce(F.sum("due").over(earlier), F.lit(0)).alias("all_due"),
            F.coalesce(F.sum("late").over(earlier), F.lit(0)).alias("all_late"),
        )
    )
    # An invoice due before its own date is among the earlier ones, but not part of its own history.
    itself = known & (F.col("due_date") < F.col("invoice_date"))
    prior_due = F.col("all_due") - F.when(itself, 1).otherwise(0)
    prior_late = F.col("all_late") - F.when(itself, late).otherwise(0)
    return (
        invoices.join(before, ["cust_num", "invoice_date"])
        .select("invoice_id", "cust_num", prior_due.alias("prior_due"), prior_late.alias("prior_late"))
        .withColumn("late_share", F.try_divide(F.col("prior_late").cast("double"), F.col("prior_due").cast("double")))
    )


def month_end_book(ledger: DataFrame) -> DataFrame:
    """Accounts and money owed as known at the end of each month, from the first month with a record to the last.

    An account's state is its newest record received by then. Only changes
    are added up: what an account's last record of a month adds to the book,
    less what its state before had added. Later records therefore never
    change an earlier month, and an account has at most one row per month.
    """
    balance = F.col("original_debt") - F.col("amount_paid")
    states = (
        ledger.withColumn("month", F.trunc(utc_day("received_at"), "month"))
        .groupBy("debtor_id", "month")
        .agg(F.max_by(F.struct(balance.alias("balance")), "received_at")["balance"].alias("balance"))
    )
    figures = {
        "n_accounts": F.lit(1).cast("long"),
        "n_owing": F.when(F.col("balance") > 0, 1).otherwise(0).cast("long"),
        "total_owed": F.when(F.col("balance") > 0, F.col("balance")).otherwise(0),
        "total_overpaid": F.when(F.col("balance") < 0, -F.col("balance")).otherwise(0),
    }
    before = Window.partitionBy("debtor_id").orderBy("month")
    held = states.select("debtor_id", "month", *[figure.alias(name) for name, figure in figures.items()])
    changes = held.select("month", *[(F.col(c) - F.coalesce(F.lag(c).over(before), F.lit(0))).alias(c) for c in figures])
    monthly = changes.groupBy("month").agg(*[F.sum(c).alias(c) for c in figures])
    span = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first is not null")
    months = span.select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    # One row per calendar month.
    book = months.join(monthly, "month", "left")
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    totals = {c: F.coalesce(F.sum(c).over(so_far), F.lit(0)) for c in figures}
    return book.select(
        "month",
        totals["n_accounts"].cast("long").alias("n_accounts"),
        F.coalesce("n_accounts", F.lit(0)).cast("long").alias("n_new"),
        totals["n_owing"].cast("long").alias("n_owing"),
        totals["total_owed"].cast("decimal(28,2)").alias("total_owed"),
        totals["total_overpaid"].cast("decimal(28,2)").alias("total_overpaid"),
    )

"""Whether the models earn their keep: late payment year by year, gain of the recovery ranking, drift of new batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.columns import money_sum, round_money
from duebook.functions.running import running_totals
from duebook.operators.model import LABEL, PROBABILITY, auc_by_scope, fit_by_group, predicted_class
from duebook.operators.movements import invoice_payment_history
from duebook.sources.workspace import checkpoint_root

INVOICE_FEATURES = ("amount", "payment_term", "late_share")


def _year_start(year: Column) -> Column:
    return F.make_date(year, F.lit(1), F.lit(1))


def late_payment_backtest(invoices: DataFrame, test_years: Sequence[int]) -> DataFrame:
    """Per test year, how well a model trained only on what was known before it tells who pays on time.

    Features are the amount, the days between invoice and due date, and the
    customer's share of late payments known on the invoice date. Training
    invoices were written and due before the year; test invoices were written
    in it. Rows without a flag or a feature are left out and repeated ones
    count once. All years are fitted together. Columns: test_year, n_train,
    n_test, accuracy, majority_share, auc; what can't be told is null.
    """
    spark = invoices.sparkSession
    checkpoint_root(spark)
    term = F.datediff("due_date", "invoice_date").cast("double").alias("payment_term")
    paid = F.when(F.col("delay_flag") == 0, 1).otherwise(0).alias(LABEL)
    once = invoices.where("delay_flag is not null").dropDuplicates(["invoice_id"])
    known = once.select("invoice_id", "invoice_date", "due_date", F.col("amount").cast("double").alias("amount"), term, paid)
    history = invoice_payment_history(invoices).select("invoice_id", "late_share")
    rows = known.join(history, "invoice_id").dropna(subset=[*INVOICE_FEATURES]).checkpoint()

    years = F.explode(F.array(*[F.lit(y) for y in test_years])).alias("test_year")
    training = rows.select("*", years).where(F.greatest("invoice_date", "due_date") < _year_start(F.col("test_year")))
    test = rows.withColumn("test_year", F.year("invoice_date")).where(F.col("test_year").isin(*test_years))
    fits = fit_by_group(training, "test_year", INVOICE_FEATURES)

    chance = F.lit(None).cast("double")
    for year, fit in fits.items():
        if fit.model is not None:
            chance = F.when(F.col("test_year") == year, fit.model.probability()).otherwise(chance)
    scored = test.withColumn(PROBABILITY, chance)
    share = F.avg(F.col(LABEL).cast("double"))
    right = (predicted_class() == F.col(LABEL)).cast("double")
    rates = scored.groupBy("test_year").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.when(F.col(PROBABILITY).isNotNull(), right)).alias("accuracy"),
        F.greatest(share, 1 - share).alias("majority_share"),
    )
    pairs = auc_by_scope(scored, scope_col="test_year", include_all=False).select(F.col("scope").alias("test_year"), "auc")
    trained = [(year, fits[year].rows_used if year in fits else 0) for year in test_years]
    report = spark.createDataFrame(trained, "test_year int, n_train long").join(rates, "test_year", "left").join(pairs, "test_year", "left")
    return report.select("test_year", "n_train", F.coalesce("n_test", F.lit(0)).alias("n_test"), "accuracy", "majority_share", "auc")


def recovery_ranking_gain(scored: DataFrame) -> DataFrame:
    """How much of the money really repaid lies in each tenth of the ranking by expected recovery.

    Rows with a positive balance, a probability and an outcome are ranked by
    probability times balance; equal values share a tenth. ``captured_share``
    adds up the tenths so far, and ``captured_by_balance`` does the same for a
    ranking by balance. Both are null if nothing was repaid.
    """
    spark = scored.sparkSession
    checkpoint_root(spark)
    usable = scored.where((F.col("balance_amount") > 0) & F.col(PROBABILITY).isNotNull() & F.col(LABEL).isNotNull())
    repaid = F.when(F.col(LABEL) == 1, F.col("balance_amount"))
    tenths = spark.range(1, 11).select(F.col("id").cast("int").alias("tenth"))
    rankings = {"expected": round_money(F.col(PROBABILITY) * F.col("balance_amount")), "balance": F.col("balance_amount")}
    for name, worth in rankings.items():
        counts = usable.groupBy(worth.alias("worth")).agg(F.count(F.lit(1)).alias("n"), money_sum(repaid).alias("repaid")).checkpoint()
        total = counts.agg(F.sum("n")).first()[0] or 0
        greater = F.lit(total) - F.col("n_to_here")
        tenth = (F.lit(1) + F.floor(greater * 10 / F.lit(max(1, total)))).cast("int")
        per_tenth = running_totals(counts, "worth", ["n"]).withColumn("tenth", tenth).groupBy("tenth")
        per_tenth = per_tenth.agg(F.sum("n").alias(f"{name}_n"), F.sum("repaid").alias(f"{name}_repaid"))
        tenths = tenths.join(per_tenth, "tenth", "left")
    # Ten rows are left; each share is this tenth's money and that of all before it.
    rows = sorted(tenths.collect())
    out, so_far = [], {"expected": 0, "balance": 0}
    sums = {name: sum(r[f"{name}_repaid"] or 0 for r in rows) for name in rankings}
    for r in rows:
        shares = []
        for name in rankings:
            so_far[name] += r[f"{name}_repaid"] or 0
            shares.append(float(so_far[name] / sums[name]) if sums[name] else None)
        out.append((r["tenth"], r["expected_n"] or 0, r["expected_repaid"] or 0, *shares))
    table = spark.createDataFrame(
        [(t, n, str(money), *shares) for t, n, money, *shares in out],
        "tenth int, n_rows long, repaid_balance string, captured_share double, captured_by_balance double",
    )
    return table.withColumn("repaid_balance", F.col("repaid_balance").cast("decimal(28,2)"))


def batch_drift(training: DataFrame, batch: DataFrame, features: Sequence[str] = ("balance_amount", "debt_ratio")) -> DataFrame:
    """How far a batch's features lie from those a model was trained on; one row per feature.

    ``distance`` is the greatest difference between the two sides' shares of
    values up to any number, 0 for equal distributions and 1 for separate
    ones. ``outside_share`` is the share of batch values beyond the least or
    greatest training value. Nulls are left out; both are null if a side has
    no values. Nothing is binned or rounded.
    """
    checkpoint_root(training.sparkSession)
    report = None
    for feature in features:
        sides = [side.select(F.col(feature).alias("value"), F.lit(n).alias("new")) for side, n in ((training, 0), (batch, 1))]
        values = sides[0].unionByName(sides[1]).where("value is not null")
        counts = values.groupBy("value").agg(F.count_if(F.col("new") == 0).alias("old"), F.sum("new").alias("new")).checkpoint()
        ends = counts.agg(
            F.sum("old").alias("n_old"), F.sum("new").alias("n_new"),
            *[f(F.when(F.col("old") > 0, F.col("value"))).alias(name) for f, name in ((F.min, "least"), (F.max, "greatest"))],
        ).first()
        n_old, n_new = ends["n_old"] or 0, ends["n_new"] or 0
        apart = F.abs(F.col("old_to_here") / F.lit(max(1, n_old)) - F.col("new_to_here") / F.lit(max(1, n_new)))
        beyond = (F.col("value") < F.lit(ends["least"])) | (F.col("value") > F.lit(ends["greatest"]))
        known = F.lit(bool(n_old and n_new))
        row = running_totals(counts, "value", ["old", "new"]).agg(
            F.lit(feature).alias("feature"),
            F.lit(n_old).cast("long").alias("n_training"),
            F.lit(n_new).cast("long").alias("n_batch"),
            F.when(known, F.max(apart)).alias("distance"),
            F.when(known, F.coalesce(F.sum(F.when(beyond, F.col("new"))), F.lit(0)) / F.lit(max(1, n_new))).alias("outside_share"),
        )
        report = row if report is None else report.unionByName(row)
    return report

"""Training, model and ranking jobs, and their ready-made queries.

``run_training`` is the modelling job on any sources: standardise them
(skipping unmappable ones), run the warn-only checks, split 70/15/15, fit on
the train part, evaluate on validation and test, and save the model and
coefficient summary. ``run_train_evaluate_rank`` adds the ranked ledger, and
``run_scoring`` scores later batches with the saved model. The labelled
rows are persisted once because the split reads them twice, and the split is
checkpointed because the fit and the evaluation read it many times.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.columns import scalar_columns
from duebook.operators import backtests as B
from duebook.operators import model as M
from duebook.operators import quality as Q
from duebook.operators import ranking as R
from duebook.operators.splitting import split_dataset as split_rows
from duebook.operators.training import (
    BANK_DEBT_MAPPING,
    COLLECTIONS_MAPPING,
    INVOICE_DELAY_MAPPING,
    MAIN_MAPPINGS,
    SYNTHETIC_BANKING_MAPPING,
    TRAINING_SOURCES,
    SourceMapping,
    labeled_rows as labeled,
    standardize,
)
from duebook.plans.ledger_jobs import UNIFIED_LEDGER_CTE
from duebook.plans.inputs import (
    REPORT_AS_OF,
    draft_modeling_table,
    modeling_table as combined_sources,
    standardized_source,
    training_rows,
    unified,
)
from duebook.schemas import MASTER_LEDGER_CONTRACT, TABLE_SCHEMAS
from duebook.sources.csv_io import csv_scan, write_table
from duebook.sources.tables import conform, load_validated, read_declared, read_input, read_table
from duebook.sources.workspace import checkpoint_root, current_table, job_folder, replace_table, table_folder

log = logging.getLogger(__name__)

MODEL_DIR, SUMMARY_TABLE, RANKINGS_TABLE, EVALUATION_TABLE, CLASSIFICATION_TABLE = (
    "repayment_model",
    "model_summary",
    "recovery_rankings",
    "evaluation",
    "classification",
)


def run_training(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    mappings: Sequence[SourceMapping] = MAIN_MAPPINGS,
    sources: Sequence[str] | None = None,
    seed: int = 42,
    input_fmt: str = "parquet",
) -> DataFrame:
    """Map the given sources, check, split, fit, save the model and evaluate it; returns the evaluation.

    ``mappings`` name each source's table and columns; a source that lacks
    one is skipped with a warning. ``sources`` limits the training rows to
    some of them. Writes ``repayment_model``, ``model_summary``,
    ``evaluation`` (accuracy and AUC) and ``classification`` (right and wrong
    predictions), both for the validation and the test part. With
    ``input_fmt="csv"`` the tables are delivered CSV files.
    """
    checkpoint_root(spark)
    modeling = combined_sources(spark, folder, mappings, input_fmt)
    Q.warn_failed_checks(Q.validate_modeling_data(modeling))
    rows = labeled(modeling, sources).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        split, sizes = split_rows(rows, 0.70, 0.15, seed)
        # The fit iterates over the split many times; a reliable checkpoint in
        # the shared folder cuts its lineage, so a lost executor costs a
        # re-read rather than a re-run of the split. Later steps need no other columns.
        split = split.select("split", M.LABEL, *M.MODEL_FEATURES).checkpoint(eager=True)
        log.info("split sizes: train %d, validation %d, test %d", *sizes)
        fit = M.fit_repayment_model(split.where(F.col("split") == "train"))
        fit.model.save(spark, os.path.join(out_dir, MODEL_DIR))
        replace_table(M.model_summary(spark, fit), os.path.join(out_dir, SUMMARY_TABLE))

        held_out = M.predict_probability(split.where(F.col("split") != "train"), fit.model)
        parts = spark.createDataFrame([("validation", sizes[1]), ("test", sizes[2])], "split string, n_split long")
        for table, figures in (
            (EVALUATION_TABLE, M.evaluate_model(held_out, group_col="split")),
            (CLASSIFICATION_TABLE, M.classification_counts(held_out, "split")),
        ):
            counts = [f.name for f in figures.schema if f.dataType.typeName() == "long"]
            report = parts.join(figures, "split", "left").fillna(0, subset=counts)
            replace_table(report, os.path.join(out_dir, table))
    finally:
        rows.unpersist()
    return current_table(spark, os.path.join(out_dir, EVALUATION_TABLE))


def run_train_evaluate_rank(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    seed: int = 42,
    as_of=None,
    input_fmt: str = "parquet",
) -> DataFrame:
    """Training on the known sources, then the ranked ledger; returns the evaluation rows (validation, test).

    ``as_of`` dates the ranked ledger's ages (default today).
    """
    evaluation = run_training(spark, folder, out_dir, MAIN_MAPPINGS, TRAINING_SOURCES, seed, input_fmt)
    model = M.RepaymentModel.load(spark, os.path.join(out_dir, MODEL_DIR))
    rankings = R.recovery_rankings(unified(spark, folder, as_of=as_of, fmt=input_fmt), model)
    replace_table(R.sorted_rankings(rankings), os.path.join(out_dir, RANKINGS_TABLE))
    return evaluation


def run_scoring(
    spark: SparkSession, folder: str, model_path: str, out_path: str, as_of=None, input_fmt: str = "parquet", fmt: str = "parquet"
) -> DataFrame:
    """Score ``new_accounts`` with a saved model, replacing the scores at ``out_path``; returns them.

    Only loads the model and never fits one: without a saved model, or with a
    batch that breaks the master-ledger contract, it fails and leaves the
    earlier scores as they are. The batch may be delivered as CSV
    (``input_fmt``), and the scores be written as CSV (``fmt``), the likeliest
    to pay first.
    """
    model = M.RepaymentModel.load(spark, model_path)
    delivered = read_input(spark, folder, "new_accounts", input_fmt, MASTER_LEDGER_CONTRACT)
    batch = conform(load_validated(delivered, MASTER_LEDGER_CONTRACT, "new_accounts"), TABLE_SCHEMAS["new_accounts"])
    scores = R.score_new_accounts(batch, model, as_of=as_of, sort=fmt == "csv")
    if fmt == "parquet":
        return replace_table(scores, out_path)
    return csv_scan(spark, write_table(scores, out_path, fmt), scores.schema, multi_line=True)


# Ready-made queries -------------------------------------------------------


def standardize_bank_debt(spark: SparkSession, folder: str) -> DataFrame:
    """The lender's recovery history in the modelling layout."""
    return standardized_source(spark, folder, BANK_DEBT_MAPPING)


def standardize_collections(spark: SparkSession, folder: str) -> DataFrame:
    """The collections book in the modelling layout."""
    return standardized_source(spark, folder, COLLECTIONS_MAPPING)


def standardize_invoice_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Receivables invoices in the modelling layout."""
    return standardized_source(spark, folder, INVOICE_DELAY_MAPPING)


def standardize_synthetic_banking(spark: SparkSession, folder: str) -> DataFrame:
    """The second loan book in the modelling layout (draft model only)."""
    return standardized_source(spark, folder, SYNTHETIC_BANKING_MAPPING)


def modeling_table(spark: SparkSession, folder: str) -> DataFrame:
    """Bank-debt, collections and invoice rows combined; unmappable sources skipped."""
    return combined_sources(spark, folder)


def modeling_data_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Warn-only checks: rows present, repeated ids, negative balances; failed ones are logged in one warning."""
    checks = Q.validate_modeling_data(combined_sources(spark, folder))
    Q.warn_failed_checks(checks)
    return checks


def duplicate_record_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every modelling row whose record id repeats within its source."""
    return Q.duplicate_rows(combined_sources(spark, folder))


def duplicate_record_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each repeated (source, record id) with its count."""
    return Q.duplicate_keys(combined_sources(spark, folder))


def source_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and sources, overall and with a label."""
    return Q.source_counts(combined_sources(spark, folder))


def label_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Share repaid per source."""
    return Q.label_balance(combined_sources(spark, folder))


def labeled_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled collections and invoice rows: the training rows."""
    return training_rows(spark, folder)


def feature_missingness(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per candidate feature among the training rows."""
    return Q.feature_missingness(training_rows(spark, folder))


def split_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows labelled train, validation or test, 70/15/15 exactly, seed 42."""
    split, sizes = split_rows(training_rows(spark, folder), 0.70, 0.15, 42)
    log.info("split sizes: train %d, validation %d, test %d", *sizes)
    return split


def inspect_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Columns, types and rows sampled of each training source."""
    names = ("bank_recoveries", "collection_accounts", "invoice_delays", "bank_loans")
    return Q.inspect_dataset(spark, [(n, read_table(spark, folder, n)) for n in names], n_max=5000)


def fit_repayment_model(spark: SparkSession, folder: str) -> DataFrame:
    """Maximum-likelihood coefficients on all training rows, with rows used and dropped."""
    return M.coefficient_table(spark, M.fit_repayment_model(training_rows(spark, folder)))


def model_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients with standard errors, z and p values, deviances and AIC."""
    return M.model_summary(spark, M.fit_repayment_model(training_rows(spark, folder)))


def fit_draft_model(spark: SparkSession, folder: str) -> DataFrame:
    """The four-feature draft model on all four sources."""
    rows = draft_modeling_table(spark, folder)
    return M.coefficient_table(spark, M.fit_repayment_model(rows, M.DRAFT_FEATURES))


def predict_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows scored with the published coefficients."""
    return M.predict_probability(training_rows(spark, folder), M.FIXED_SCORING_MODEL)


def _fixed_scores(spark: SparkSession, folder: str) -> DataFrame:
    return M.predict_probability(training_rows(spark, folder), M.FIXED_SCORING_MODEL)


def evaluate_model(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and exact AUC of the published coefficients on the training rows."""
    return M.evaluate_model(_fixed_scores(spark, folder))


def repayment_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact AUC per source and overall."""
    return M.auc_by_scope(_fixed_scores(spark, folder))


def approx_auc_binned(spark: SparkSession, folder: str) -> DataFrame:
    """AUC from at most 1,000 score bins per source and overall."""
    return M.binned_auc_by_scope(_fixed_scores(spark, folder))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted against actual class counts at a 0.5 threshold."""
    return M.confusion_matrix(_fixed_scores(spark, folder))


def scoring_features(spark: SparkSession, folder: str) -> DataFrame:
    """Model features of every ledger row."""
    return R.scoring_features(unified(spark, folder))


def recovery_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Rankings with the published coefficients, written over the previous ones."""
    rankings = R.recovery_rankings(unified(spark, folder), M.FIXED_SCORING_MODEL)
    return replace_table(R.sorted_rankings(rankings), table_folder(spark, folder, RANKINGS_TABLE))


def collection_priority_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts and expected recovery per collection priority."""
    return R.collection_priority_counts(R.recovery_rankings(unified(spark, folder), M.FIXED_SCORING_MODEL))


def top_expected_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen highest expected recoveries."""
    return R.top_expected_recovery(R.recovery_rankings(unified(spark, folder), M.FIXED_SCORING_MODEL))


def recovery_rankings_fitted(spark: SparkSession, folder: str) -> DataFrame:
    """Rankings with a model fitted on all training rows, written over the previous ones."""
    fit = M.fit_repayment_model(training_rows(spark, folder))
    rankings = R.recovery_rankings(unified(spark, folder), fit.model)
    return replace_table(R.sorted_rankings(rankings), table_folder(spark, folder, "recovery_rankings_fitted"))


def score_new_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Save the published model, load it as a later job would, and score the batch."""
    path = os.path.join(job_folder(spark, "score_new_accounts"), MODEL_DIR)
    M.FIXED_SCORING_MODEL.save(spark, path)
    batch = read_declared(spark, folder, "new_accounts", MASTER_LEDGER_CONTRACT)
    return R.score_new_accounts(batch, M.RepaymentModel.load(spark, path), as_of=REPORT_AS_OF)


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save, reload and score: estimates before and after the round trip.

    Columns: term, fitted_estimate, loaded_estimate, and the training rows'
    mean probability under each, which must agree.
    """
    rows = training_rows(spark, folder)
    fit = M.fit_repayment_model(rows)
    path = os.path.join(job_folder(spark, "model_roundtrip"), MODEL_DIR)
    fit.model.save(spark, path)
    loaded = M.RepaymentModel.load(spark, path)
    estimates = spark.createDataFrame(
        [(t, e, loaded.estimates().get(t)) for t, e in fit.model.estimates().items()],
        "term string, fitted_estimate double, loaded_estimate double",
    )
    means = rows.agg(
        F.avg(fit.model.probability()).alias("fitted_mean_probability"),
        F.avg(loaded.probability()).alias("loaded_mean_probability"),
    )
    return estimates.select("*", *scalar_columns(means))


def saved_model_scoring_run(spark: SparkSession, folder: str) -> DataFrame:
    """Fits and saves the repayment model, then scores the new accounts in a run that only loads it."""
    path = table_folder(spark, folder, MODEL_DIR)
    M.fit_repayment_model(training_rows(spark, folder)).model.save(spark, path)
    return run_scoring(spark, folder, path, table_folder(spark, folder, "new_account_scores"), REPORT_AS_OF)


CALLER_SOURCES = (
    SourceMapping("collections", "collection_accounts", "customer_id", "outstanding_amount", "payment_status",
                  "value_in", ("Paid",), ratio_denominator="loan_amount"),
    SourceMapping("loans", "bank_loans", "customer_id", "outstanding_balance", "loan_status",
                  "value_in", ("Closed",), ratio_denominator="loan_amount"),
)
"""Two books described only by their ids, balances, original amounts and outcomes."""


def train_caller_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Trains on ``CALLER_SOURCES``; returns right and wrong predictions on validation and test."""
    out_dir = table_folder(spark, folder, "train_caller_sources")
    run_training(spark, folder, out_dir, CALLER_SOURCES)
    return current_table(spark, os.path.join(out_dir, CLASSIFICATION_TABLE))


def source_specific_models(spark: SparkSession, folder: str) -> DataFrame:
    """One model per source on the features that source has, each saved for later scoring."""
    term = F.datediff("due_date", "invoice_date").alias("payment_term")
    invoices = read_table(spark, folder, "invoice_delays").select("*", term)
    amount_and_term = standardize(invoices, replace(INVOICE_DELAY_MAPPING, days="payment_term"))
    books = {
        COLLECTIONS_MAPPING.source: (standardize_collections(spark, folder), M.DRAFT_FEATURES),
        INVOICE_DELAY_MAPPING.source: (
            amount_and_term.withColumnRenamed("days_past_due", "payment_term"),
            ("balance_amount", "payment_term"),
        ),
        SYNTHETIC_BANKING_MAPPING.source: (
            standardize_synthetic_banking(spark, folder),
            ("balance_amount", "debt_ratio", "days_past_due"),
        ),
    }
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [rows for rows, _ in books.values()])
    table, models = M.fit_and_rate(rows, "source", {source: features for source, (_, features) in books.items()})
    for source, model in models.items():
        if model is not None:
            model.save(spark, table_folder(spark, folder, f"{MODEL_DIR}_{source}"))
    return table


def late_payment_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How well models trained on earlier invoices tell who pays on time in 2024, 2025 and 2026."""
    return B.late_payment_backtest(read_declared(spark, folder, "invoice_delays"), (2024, 2025, 2026))


def recovery_ranking_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Money really repaid per tenth of the ranking by expected recovery, against ranking by balance."""
    return B.recovery_ranking_gain(_fixed_scores(spark, folder))


def batch_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far the new accounts' balances and debt ratios lie from those of the training rows."""
    batch = read_declared(spark, folder, "new_accounts", MASTER_LEDGER_CONTRACT)
    return B.batch_drift(training_rows(spark, folder), R.score_new_accounts(batch, M.FIXED_SCORING_MODEL, as_of=REPORT_AS_OF))


def train_evaluate_rank(spark: SparkSession, folder: str) -> DataFrame:
    """The whole modelling job in a fresh job folder; returns validation and test metrics."""
    return run_train_evaluate_rank(spark, folder, job_folder(spark, "train_evaluate_rank"), as_of=REPORT_AS_OF)



# Reference SQL (DuckDB dialect) over the raw tables, used to test the
# queries above.

STANDARDIZE_BANK_DEBT_SQL = """
SELECT 'bank_debt' AS source, CAST(id AS VARCHAR) AS record_id,
       CAST(CASE WHEN actual_recovery_amount IS NULL THEN NULL WHEN actual_recovery_amount > 0 THEN 1 ELSE 0 END AS INTEGER) AS outcome_repaid,
       CAST(expected_recovery_amount AS DECIMAL(18,2)) AS balance_amount, CAST(1.0 AS DOUBLE) AS debt_ratio,
       CAST(NULL AS INTEGER) AS days_past_due, CAST(NULL AS INTEGER) AS risk_flag
FROM bank_recoveries
"""

STANDARDIZE_COLLECTIONS_SQL = """
SELECT 'collections' AS source, customer_id AS record_id,
       CAST(coalesce(payment_status = 'Paid', false) AS INTEGER) AS outcome_repaid,
       CAST(outstanding_amount AS DECIMAL(18,2)) AS balance_amount,
       CAST(outstanding_amount AS DOUBLE) / CAST(CASE WHEN loan_amount IS NULL THEN NULL ELSE greatest(loan_amount, 1) END AS DOUBLE) AS debt_ratio,
       CAST(days_past_due AS INTEGER) AS days_past_due,
       CAST(coalesce(lower(risk_level) IN ('high', 'severe', 'critical'), false) AS INTEGER) AS risk_flag
FROM collection_accounts
"""

STANDARDIZE_INVOICE_DELAY_SQL = """
SELECT 'invoice_delay' AS source, CAST(cust_num AS VARCHAR) AS record_id,
       CAST(CASE WHEN delay_flag IS NULL THEN NULL WHEN delay_flag = 0 THEN 1 ELSE 0 END AS INTEGER) AS outcome_repaid,
       CAST(amount AS DECIMAL(18,2)) AS balance_amount, CAST(1.0 AS DOUBLE) AS debt_ratio,
       CAST(NULL AS INTEGER) AS days_past_due, CAST(NULL AS INTEGER) AS risk_flag
FROM invoice_delays
"""

STANDARDIZE_SYNTHETIC_BANKING_SQL = """
SELECT 'synthetic_banking' AS source, customer_id AS record_id,
       CAST(coalesce(loan_status = 'Closed', false) AS INTEGER) AS outcome_repaid,
       CAST(outstanding_balance AS DECIMAL(18,2)) AS balance_amount,
       CAST(outstanding_balance AS DOUBLE) / CAST(CASE WHEN loan_amount IS NULL THEN NULL ELSE greatest(loan_amount, 1) END AS DOUBLE) AS debt_ratio,
       CAST(days_past_due AS INTEGER) AS days_past_due, CAST(NULL AS INTEGER) AS risk_flag
FROM bank_loans
"""

MODELING_CTE = (
    "WITH modeling AS ("
    + STANDARDIZE_BANK_DEBT_SQL
    + " UNION ALL "
    + STANDARDIZE_COLLECTIONS_SQL
    + " UNION ALL "
    + STANDARDIZE_INVOICE_DELAY_SQL
    + "), labeled AS (SELECT * FROM modeling WHERE outcome_repaid IS NOT NULL"
    " AND source IN ('collections', 'invoice_delay')),"
    " scored AS (SELECT *, 1.0 / (1.0 + exp(-(2.0 + (-0.00001) * CAST(balance_amount AS DOUBLE) + (-3.3) * debt_ratio)))"
    " AS predicted_probability FROM labeled)\n"
)

MODELING_TABLE_SQL = MODELING_CTE + "SELECT * FROM modeling"

LABELED_ROWS_SQL = MODELING_CTE + "SELECT * FROM labeled"

FEATURE_MISSINGNESS_SQL = MODELING_CTE + """
SELECT f.feature, f.n_missing, t.n AS n_rows FROM (
  SELECT 'balance_amount' AS feature, count(*) FILTER (WHERE balance_amount IS NULL) AS n_missing FROM labeled
  UNION ALL SELECT 'debt_ratio', count(*) FILTER (WHERE debt_ratio IS NULL) FROM labeled
  UNION ALL SELECT 'days_past_due', count(*) FILTER (WHERE days_past_due IS NULL) FROM labeled
  UNION ALL SELECT 'risk_flag', count(*) FILTER (WHERE risk_flag IS NULL) FROM labeled
) f, (SELECT count(*) AS n FROM labeled) t
"""

DUPLICATE_RECORD_KEYS_SQL = MODELING_CTE + """
SELECT source, record_id, count(*) AS n FROM modeling GROUP BY source, record_id HAVING count(*) > 1
"""

DUPLICATE_RECORD_ROWS_SQL = MODELING_CTE + """
SELECT m.* FROM modeling m
JOIN (SELECT source, record_id FROM modeling GROUP BY source, record_id HAVING count(*) > 1) d
  ON m.source IS NOT DISTINCT FROM d.source AND m.record_id IS NOT DISTINCT FROM d.record_id
"""

MODELING_DATA_CHECKS_SQL = MODELING_CTE + """
, k AS (SELECT source, record_id, count(*) AS n FROM modeling GROUP BY source, record_id)
SELECT 'rows_present' AS "check", (SELECT count(*) FROM modeling) AS n_rows, (SELECT count(*) FROM modeling) > 0 AS passed
UNION ALL
SELECT 'duplicate_ids', CAST(coalesce((SELECT sum(n) FROM k WHERE n > 1), 0) AS BIGINT),
       coalesce((SELECT sum(n) FROM k WHERE n > 1), 0) = 0
UNION ALL
SELECT 'negative_balance', (SELECT count(*) FROM modeling WHERE balance_amount < 0),
       (SELECT count(*) FROM modeling WHERE balance_amount < 0) = 0
"""

SOURCE_COUNTS_SQL = MODELING_CTE + """
SELECT count(*) AS total_rows, count(DISTINCT source) AS total_sources,
       count(outcome_repaid) AS labelled_rows,
       count(DISTINCT source) FILTER (WHERE outcome_repaid IS NOT NULL) AS labelled_sources
FROM modeling
"""

LABEL_BALANCE_SQL = MODELING_CTE + """
SELECT source, count(*) AS n, avg(CAST(outcome_repaid AS DOUBLE)) AS pct_repaid
FROM modeling WHERE outcome_repaid IS NOT NULL GROUP BY source
"""

PREDICT_PROBABILITY_SQL = MODELING_CTE + "SELECT * FROM scored"

EVALUATE_MODEL_SQL = MODELING_CTE + """
, kept AS (SELECT * FROM scored WHERE balance_amount IS NOT NULL AND predicted_probability IS NOT NULL)
, per_score AS (SELECT predicted_probability AS s, count(*) FILTER (WHERE outcome_repaid = 1) AS pos,
                       count(*) FILTER (WHERE outcome_repaid = 0) AS neg FROM kept GROUP BY 1)
, ranked AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
             FROM per_score)
, a AS (SELECT sum(pos) AS p, sum(neg) AS q, sum(pos * (below + neg / 2.0)) AS w FROM ranked)
SELECT (SELECT count(*) FROM kept) AS n_rows,
       (SELECT avg(CASE WHEN (CASE WHEN predicted_probability > 0.5 THEN 1 ELSE 0 END) = outcome_repaid THEN 1.0 ELSE 0.0 END) FROM kept) AS accuracy,
       CASE WHEN p > 0 AND q > 0 THEN w / (p * q) END AS auc
FROM a
"""

REPAYMENT_AUC_SQL = MODELING_CTE + """
, scoped AS (SELECT source AS scope, predicted_probability AS s, outcome_repaid AS y FROM scored WHERE predicted_probability IS NOT NULL
             UNION ALL SELECT 'all', predicted_probability, outcome_repaid FROM scored WHERE predicted_probability IS NOT NULL)
, per_score AS (SELECT scope, s, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM scoped GROUP BY 1, 2)
, ranked AS (SELECT scope, pos, neg,
                    coalesce(sum(neg) OVER (PARTITION BY scope ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
             FROM per_score)
SELECT scope, CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM ranked GROUP BY scope
"""

CONFUSION_MATRIX_SQL = MODELING_CTE + """
SELECT CAST(CASE WHEN predicted_probability > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS predicted,
       CAST(outcome_repaid AS INTEGER) AS actual, count(*) AS n
FROM scored WHERE balance_amount IS NOT NULL AND predicted_probability IS NOT NULL GROUP BY 1, 2
"""

_LEDGER_SCORES = """
, scored_ledger AS (
  SELECT *, CAST(remaining_balance AS DOUBLE) / CAST(CASE WHEN original_debt IS NULL THEN NULL ELSE greatest(original_debt, 1) END AS DOUBLE) AS debt_ratio
  FROM ledger
), probs AS (
  SELECT *, 1.0 / (1.0 + exp(-(2.0 + (-0.00001) * CAST(remaining_balance AS DOUBLE) + (-3.3) * debt_ratio))) AS p FROM scored_ledger
), rankings AS (
  SELECT debtor_id, debtor_name, remaining_balance, critical_alert, risk_tier, p AS predicted_payment_probability,
         CAST(round(CAST(p * CAST(remaining_balance AS DOUBLE) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS expected_recovery_value,
         CASE WHEN critical_alert = false THEN 'Not Flagged' WHEN p >= 0.6 THEN 'High Priority'
              WHEN p >= 0.3 THEN 'Medium Priority' ELSE 'Low Priority - consider write-off' END AS worth_pursuing
  FROM probs
)
"""

SCORE_NEW_ACCOUNTS_SQL = """
SELECT *, CAST(original_debt - amount_paid AS DECIMAL(19,2)) AS remaining_balance,
       CAST(original_debt - amount_paid AS DECIMAL(19,2)) AS balance_amount,
       CAST(original_debt - amount_paid AS DOUBLE) / CAST(CASE WHEN original_debt IS NULL THEN NULL ELSE greatest(original_debt, 1) END AS DOUBLE) AS debt_ratio,
       CAST(DATE '2027-01-01' - billing_month AS INTEGER) AS days_past_due,
       1.0 / (1.0 + exp(-(2.0 + (-0.00001) * CAST(original_debt - amount_paid AS DOUBLE)
              + (-3.3) * (CAST(original_debt - amount_paid AS DOUBLE) / CAST(CASE WHEN original_debt IS NULL THEN NULL ELSE greatest(original_debt, 1) END AS DOUBLE))))) AS predicted_payment_probability
FROM new_accounts
"""


def _ledger_sql(tail: str) -> str:
    return UNIFIED_LEDGER_CTE + _LEDGER_SCORES + tail


SCORING_FEATURES_SQL = _ledger_sql("""
SELECT debtor_id, remaining_balance AS balance_amount, debt_ratio,
       CAST(CASE WHEN is_blacklisted OR has_external_debts THEN 1
                 WHEN NOT (is_blacklisted OR has_external_debts) THEN 0 END AS INTEGER) AS risk_flag
FROM scored_ledger
""")

RECOVERY_RANKINGS_SQL = _ledger_sql("SELECT * FROM rankings")

COLLECTION_PRIORITY_COUNTS_SQL = _ledger_sql("""
SELECT worth_pursuing, count(*) AS n, CAST(coalesce(sum(expected_recovery_value), 0) AS DECIMAL(28,2)) AS total_expected_recovery
FROM rankings GROUP BY worth_pursuing
""")

TOP_EXPECTED_RECOVERY_SQL = _ledger_sql("""
SELECT CAST(row_number() OVER (ORDER BY expected_recovery_value DESC NULLS LAST, debtor_id) AS INTEGER) AS position, *
FROM rankings ORDER BY position LIMIT 15
""")

RECOVERY_RANKING_GAIN_SQL = MODELING_CTE + """
, r AS (SELECT balance_amount AS b, outcome_repaid AS y,
               CAST(round(CAST(predicted_probability * CAST(balance_amount AS DOUBLE) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS e
        FROM scored WHERE balance_amount > 0 AND predicted_probability IS NOT NULL)
, t AS (SELECT b, y, 1 + 10 * (rank() OVER (ORDER BY e DESC) - 1) // count(*) OVER () AS by_e,
               1 + 10 * (rank() OVER (ORDER BY b DESC) - 1) // count(*) OVER () AS by_b FROM r)
SELECT CAST(k AS INTEGER) AS tenth, count(*) FILTER (WHERE by_e = k) AS n_rows,
       CAST(coalesce(sum(b) FILTER (WHERE by_e = k AND y = 1), 0) AS DECIMAL(28,2)) AS repaid_balance,
       CAST(sum(b) FILTER (WHERE by_e <= k AND y = 1) AS DOUBLE) / sum(b) FILTER (WHERE y = 1) AS captured_share,
       CAST(sum(b) FILTER (WHERE by_b <= k AND y = 1) AS DOUBLE) / sum(b) FILTER (WHERE y = 1) AS captured_by_balance
FROM range(1, 11) tenths(k) LEFT JOIN t ON true GROUP BY k
"""

BATCH_DRIFT_SQL = MODELING_CTE + """
, v AS (
  SELECT 'balance_amount' AS feature, CAST(balance_amount AS DOUBLE) AS x, 0 AS fresh FROM labeled
  UNION ALL SELECT 'debt_ratio', debt_ratio, 0 FROM labeled
  UNION ALL SELECT 'balance_amount', CAST(original_debt - amount_paid AS DOUBLE), 1 FROM new_accounts
  UNION ALL SELECT 'debt_ratio', CAST(original_debt - amount_paid AS DOUBLE)
                   / CAST(CASE WHEN original_debt IS NULL THEN NULL ELSE greatest(original_debt, 1) END AS DOUBLE), 1 FROM new_accounts
), s AS (
  SELECT feature, x, fresh, sum(1 - fresh) OVER f AS old_to_here, sum(fresh) OVER f AS new_to_here,
         sum(1 - fresh) OVER p AS n_old, sum(fresh) OVER p AS n_new,
         min(x) FILTER (WHERE fresh = 0) OVER p AS least, max(x) FILTER (WHERE fresh = 0) OVER p AS greatest
  FROM v WHERE x IS NOT NULL WINDOW f AS (PARTITION BY feature ORDER BY x), p AS (PARTITION BY feature)
)
SELECT feature, CAST(max(n_old) AS BIGINT) AS n_training, CAST(max(n_new) AS BIGINT) AS n_batch,
       max(abs(old_to_here / n_old - new_to_here / n_new)) AS distance,
       count(*) FILTER (WHERE fresh = 1 AND (x < least OR x > greatest)) / max(n_new) AS outside_share
FROM s GROUP BY feature
"""

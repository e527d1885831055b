"""Ready-made question queries over the question log and the unified ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.operators import questions as Q
from duebook.plans.inputs import REPORT_AS_OF, questions_input, unified


def extract_debtor_id(spark: SparkSession, folder: str) -> DataFrame:
    """The debtor id each logged question names, if any."""
    return Q.extract_debtor_id(questions_input(spark, folder))


def answer_questions(spark: SparkSession, folder: str) -> DataFrame:
    """An offline keyword answer per logged question."""
    return Q.answer_questions(questions_input(spark, folder), unified(spark, folder))


def ask_one_question(
    spark: SparkSession, folder: str, question: str = "Which customers have the LARGEST balances?", rate=1, as_of=REPORT_AS_OF
) -> DataFrame:
    """The answer to one question, without a question log."""
    return Q.answer_question(question, unified(spark, folder, rate=rate, as_of=as_of))


def question_context(spark: SparkSession, folder: str) -> DataFrame:
    """The data context an assistant would get for each question."""
    return Q.question_context(questions_input(spark, folder), unified(spark, folder))


def question_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """The full prompt an assistant would get for each question; nothing is sent."""
    return Q.question_prompts(questions_input(spark, folder), unified(spark, folder))


# Reference SQL (DuckDB dialect) over the raw table, used to test extract_debtor_id.

EXTRACT_DEBTOR_ID_SQL = """
SELECT question_id,
       TRY_CAST(NULLIF(regexp_extract(question, '(?i)debtor[_\\s]?([0-9]+)', 1), '') AS BIGINT) AS debtor_id
FROM portfolio_questions
"""

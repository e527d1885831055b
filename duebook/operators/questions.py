"""Portfolio questions answered as batch jobs over a question log.

Each question is matched to an intent by ordered substring rules on its
lower-cased text; the debtor id it names (if any) is found with a regular
expression. The ledger aggregates an answer needs are computed once, as a
single one-row aggregate plus a bounded top-5, computed up front, and
attached to every question as constants, so the cost is one small job over
the ledger plus one pass over the questions, whatever their number.

Context and prompts for an external assistant are built the same way; the
only per-account data joined in are the ledger rows of ids that questions
actually name (semi-joined first, so the ledger is never grouped whole).
Nothing is sent anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.columns import (
    count_true,
    grouped_number,
    money_sum,
    na_text,
    literal_columns,
    mean_money,
    scalar_columns,
)
from duebook.operators.portfolio import portfolio_summary, top_balances

DEBTOR_ID_PATTERN = r"(?i)debtor[_\s\x{85}\p{Z}]?([0-9]+)"
"""'debtor' in any case, at most one underscore or white-space character of any script, then ASCII digits."""

# Intent rules in the order they are tried: (intent, substrings of the lower-cased question).
INTENT_RULES = (
    ("critical", ("critical", "flagged", "alert")),
    ("profit", ("profit", "loss")),
    ("blacklist", ("blacklist",)),
    ("average", ("average", "mean balance")),
    ("count", ("how many accounts", "total accounts")),
    ("top", ("top", "largest", "biggest")),
)
HELP_INTENT = "help"

FLAGGED_CONTEXT_TERMS = ("flagged", "critical", "worth pursuing")
"""Lower-cased substrings that limit a summary context to alerted accounts."""

HELP_TEXT = "Topics: alerts; profit; blacklist; mean balance; account total; highest balances."

ASSISTANT_INSTRUCTION = "Answer the question at the end from the figures below and from nothing else. Say so if they don't settle it."


def extract_debtor_id_col(question: Column | str = "question") -> Column:
    """The id in the leftmost 'debtor<sep?><digits>' of the text; null if none.

    Leading zeros are dropped; a digit run beyond the bigint range is null.
    """
    q = F.col(question) if isinstance(question, str) else question
    digits = F.regexp_extract(q, DEBTOR_ID_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def extract_debtor_id(questions: DataFrame) -> DataFrame:
    """question_id, debtor_id."""
    return questions.select("question_id", extract_debtor_id_col().alias("debtor_id"))


def intent_col(question: Column | str = "question") -> Column:
    """First matching intent of the lower-cased question; ``help`` otherwise."""
    q = F.lower(F.col(question) if isinstance(question, str) else question)
    expr = None
    for intent, needles in INTENT_RULES:
        cond = None
        for needle in needles:
            c = q.contains(F.lit(needle))
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(intent)) if expr is None else expr.when(cond, F.lit(intent))
    return F.coalesce(expr.otherwise(F.lit(HELP_INTENT)), F.lit(HELP_INTENT))


def answer_facts(ledger: DataFrame) -> DataFrame:
    """One row with every aggregate an offline answer may quote."""
    facts = ledger.agg(
        count_true("critical_alert").cast("long").alias("alerted"),
        money_sum(F.when(F.col("critical_alert"), F.col("remaining_balance"))).alias("alerted_balance"),
        money_sum("net_profit").alias("total_net_profit"),
        count_true("is_blacklisted").cast("long").alias("blacklisted"),
        mean_money("remaining_balance").alias("mean_balance"),
        F.count(F.lit(1)).alias("accounts"),
    )
    top = top_balances(ledger, 5).agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("position", "debtor_id", "debtor_name", "remaining_balance"))),
                lambda r: F.concat(
                    r["position"].cast("string"),
                    F.lit(". debtor "),
                    na_text(r["debtor_id"]),
                    F.lit(" ("),
                    na_text(r["debtor_name"]),
                    F.lit("): R"),
                    F.coalesce(F.format_number(r["remaining_balance"], 2), F.lit("NA")),
                ),
            ),
            "\n",
        ).alias("top_text")
    )
    return facts.select("*", *scalar_columns(top))


def _r(c: str) -> Column:
    amount = F.col(c)
    sign = F.when(amount < 0, F.lit("-")).otherwise(F.lit(""))
    return F.coalesce(F.concat(sign, F.lit("R"), grouped_number(amount)), F.lit("NA"))


def answer_questions(questions: DataFrame, ledger: DataFrame) -> DataFrame:
    """question_id, intent, answer - offline keyword answers from ledger aggregates.

    The ledger figures (one row) are computed once, up front, and every
    question's answer is a projection over them.
    """
    return answer_with_facts(questions, literal_columns(answer_facts(ledger)))


def answer_question(question: str, ledger: DataFrame) -> DataFrame:
    """question, intent, answer of one question, by the same rules as ``answer_questions``."""
    asked = ledger.sparkSession.createDataFrame([(0, question)], "question_id long, question string")
    answered = answer_questions(asked, ledger)
    return asked.join(answered, "question_id").select("question", "intent", "answer")


def answer_with_facts(questions: DataFrame, facts: list[Column]) -> DataFrame:
    """Answers from the ``answer_facts`` figures given as columns."""
    joined = questions.select("question_id", intent_col().alias("intent"), *facts)
    intent = F.col("intent")
    verdict = F.when(F.col("total_net_profit") >= 0, F.lit("net profit")).otherwise(F.lit("net loss"))
    texts = {
        "critical": ("Alerted: ", F.col("alerted").cast("string"), ", owing ", _r("alerted_balance"), " in all."),
        "profit": ("Result to date: ", verdict, ", R", grouped_number(F.col("total_net_profit")), "."),
        "blacklist": ("Blacklisted: ", F.col("blacklisted").cast("string"), " (accounts: ", F.col("accounts").cast("string"), ")."),
        "average": ("Mean balance per account: ", _r("mean_balance"), "."),
        "count": ("Accounts on the books: ", F.col("accounts").cast("string"), "."),
        "top": ("Highest balances first:\n", F.coalesce(F.col("top_text"), F.lit(""))),
    }
    answer = F.when(intent == HELP_INTENT, F.lit(HELP_TEXT))
    for name, parts in texts.items():
        answer = answer.when(intent == name, F.concat(*(F.lit(p) if isinstance(p, str) else p for p in parts)))
    return joined.select("question_id", "intent", answer.alias("answer"))


def _summary_text(prefix: str) -> Column:
    """The figures of one scope as ``name = value`` lines."""
    figures = {
        "accounts": F.col(f"{prefix}accounts"),
        "alerted": F.col(f"{prefix}alerts"),
        "blacklisted": F.col(f"{prefix}blacklisted"),
        "owing elsewhere": F.col(f"{prefix}external_debts"),
        "by tier": F.col(f"{prefix}tier_counts"),
        "owed": _r(f"{prefix}outstanding"),
        "profit": _r(f"{prefix}net_profit"),
    }
    lines = [F.concat(F.lit(f"{name} = "), value.cast("string")) for name, value in figures.items()]
    return F.concat_ws("\n", F.lit("Ledger totals, money in Rand"), *lines)


def _account_texts(ledger: DataFrame, ids: DataFrame) -> DataFrame:
    """Per requested id, all its ledger rows as text (ids present only)."""
    rows = ledger.join(ids, "debtor_id", "left_semi")
    line = F.concat_ws(
        "; ",
        F.concat(F.lit("debtor_id="), na_text("debtor_id")),
        F.concat(F.lit("debtor_name="), na_text("debtor_name")),
        F.concat(F.lit("billing_month="), na_text("billing_month")),
        F.concat(F.lit("original_debt="), na_text("original_debt")),
        F.concat(F.lit("amount_paid="), na_text("amount_paid")),
        F.concat(F.lit("cost_to_acquire="), na_text("cost_to_acquire")),
        F.concat(F.lit("is_blacklisted="), na_text("is_blacklisted")),
        F.concat(F.lit("has_external_debts="), na_text("has_external_debts")),
        F.concat(F.lit("remaining_balance="), na_text("remaining_balance")),
        F.concat(F.lit("net_profit="), na_text("net_profit")),
        F.concat(F.lit("days_past_due="), na_text("days_past_due")),
        F.concat(F.lit("critical_alert="), na_text("critical_alert")),
        F.concat(F.lit("risk_tier="), na_text("risk_tier")),
    )
    return rows.groupBy("debtor_id").agg(
        F.concat(
            F.lit("Ledger records of the account, money in Rand\n"),
            F.array_join(F.array_sort(F.collect_list(line)), "\n"),
        ).alias("_account_text")
    )


def question_context(questions: DataFrame, ledger: DataFrame) -> DataFrame:
    """question_id, context_kind, debtor_id, context.

    ``account`` when the named id is in the ledger (its rows as text);
    otherwise a flagged-only or whole-portfolio summary.
    """
    return _contexts(questions, ledger).drop("question")


def _contexts(questions: DataFrame, ledger: DataFrame) -> DataFrame:
    with_ids = questions.select("question_id", "question", extract_debtor_id_col().alias("_id"))
    requested = with_ids.where(F.col("_id").isNotNull()).select(F.col("_id").alias("debtor_id")).distinct()
    accounts = _account_texts(ledger, requested).withColumnRenamed("debtor_id", "_id")
    summaries = portfolio_summary(ledger)
    # Fold the two scope rows into one wide row: the ledger is summarised
    # once, up front, and its figures become constants of the main plan.
    figures = [c for c in summaries.columns if c != "scope"]
    summary_row = summaries.agg(
        *[
            F.max(F.when(F.col("scope") == scope, F.col(c))).alias(f"{scope}_{c}")
            for scope in ("all", "flagged")
            for c in figures
        ]
    )
    joined = with_ids.join(accounts, "_id", "left").select("*", *literal_columns(summary_row))
    lowered = F.lower(F.col("question"))
    flagged_q = None
    for term in FLAGGED_CONTEXT_TERMS:
        c = lowered.contains(F.lit(term))
        flagged_q = c if flagged_q is None else (flagged_q | c)
    kind = (
        F.when(F.col("_account_text").isNotNull(), F.lit("account"))
        .when(F.coalesce(flagged_q, F.lit(False)), F.lit("flagged_summary"))
        .otherwise(F.lit("portfolio_summary"))
    )
    context = (
        F.when(kind == "account", F.col("_account_text"))
        .when(kind == "flagged_summary", _summary_text("flagged_"))
        .otherwise(_summary_text("all_"))
    )
    return joined.select(
        "question_id",
        kind.alias("context_kind"),
        F.when(kind == "account", F.col("_id")).alias("debtor_id"),
        context.alias("context"),
        "question",
    )


def question_prompts(questions: DataFrame, ledger: DataFrame) -> DataFrame:
    """question_id, prompt: instruction, the question's context, then the question."""
    ctx = _contexts(questions, ledger)
    prompt = F.concat(
        F.lit(ASSISTANT_INSTRUCTION),
        F.lit("\n\n"),
        F.col("context"),
        F.lit("\n\nThe question:\n"),
        F.coalesce(F.col("question"), F.lit("")),
    )
    return ctx.select("question_id", prompt.alias("prompt"))


def requested_ids(questions: DataFrame) -> DataFrame:
    """Distinct non-null debtor ids named in the questions."""
    return (
        questions.select(extract_debtor_id_col().alias("debtor_id"))
        .where(F.col("debtor_id").isNotNull())
        .distinct()
    )

"""Command line for the batch jobs.

    python -m duebook ledger-run --tables DIR --out DIR [--rate 16.5] [--as-of 2027-01-01] [--format csv]
                                 [--input-format csv] [--partition-by-month]
    python -m duebook train --tables DIR --out DIR [--seed 42] [--as-of 2027-01-01] [--sources FILE] [--input-format csv]
    python -m duebook score --tables DIR --out DIR --model DIR [--as-of 2027-01-01] [--input-format csv] [--format csv]
    python -m duebook strategy --tables DIR --out DIR [--input-format csv]
    python -m duebook ask --tables DIR "Which customers have the largest balances?"
    python -m duebook report --out DIR portfolio_kpis

``--tables`` holds the input tables as ``<name>.parquet``, or ``<name>.csv``
with ``--input-format csv``; outputs are written under ``--out``, each run in
its own folder (``duebook.sources.workspace.current_path`` names the newest).
``report`` prints a portfolio report from the summary that ``ledger-run``
left under ``--out``. ``--sources`` is a JSON list of source mappings (the fields
of ``SourceMapping``) to train on instead of the known sources; no ledger is
ranked then. ``--model`` is the ``repayment_model`` that ``train`` saved. Spark settings come from
``spark-submit`` or the environment; ``--master`` is for local runs.
"""

from __future__ import annotations

import argparse
import json
import logging


REPORTS = (
    "portfolio_kpis", "quick_insights", "tier_breakdown", "monthly_pnl", "critical_exposure", "profit_verdict", "portfolio_stats",
    "portfolio_summary",
)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="duebook", description="Debt-portfolio jobs on Spark")
    parser.add_argument("--master", default=None, help="Spark master for local runs, e.g. local[8]")
    sub = parser.add_subparsers(dest="job", required=True)

    ledger = sub.add_parser("ledger-run", help="unified ledger with notices and monthly profit")
    ledger.add_argument("--rate", type=float, default=16.5)
    ledger.add_argument("--as-of", default=None)
    ledger.add_argument("--partition-by-month", action="store_true")

    train = sub.add_parser("train", help="standardise, split, fit, evaluate, save and rank")
    train.add_argument("--seed", type=int, default=42)
    train.add_argument("--as-of", default=None)
    train.add_argument("--sources", type=argparse.FileType(encoding="utf-8"), default=None)

    score = sub.add_parser("score", help="score new accounts with a saved model")
    score.add_argument("--model", required=True)
    score.add_argument("--as-of", default=None)

    strategy = sub.add_parser("strategy", help="recovery-strategy cost and benefit at each cutoff")
    for p in (ledger, score):
        p.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    for p in (ledger, train, score, strategy):
        p.add_argument("--input-format", choices=("parquet", "csv"), default="parquet")

    ask = sub.add_parser("ask", help="answer one question about the portfolio")
    ask.add_argument("question")
    ask.add_argument("--as-of", default=None)

    report = sub.add_parser("report", help="a portfolio report from the last ledger run's summary")
    report.add_argument("name", choices=REPORTS)

    for p in (ledger, train, score, strategy, ask):
        p.add_argument("--tables", required=True)
    for p in (ledger, train, score, strategy, report):
        p.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")

    from pyspark.sql import SparkSession

    from duebook.session import build_session

    spark = build_session(args.master) if args.master else SparkSession.builder.appName("duebook").getOrCreate()

    if args.job == "ledger-run":
        from duebook.plans.ledger_jobs import run_ledger_batch

        out = run_ledger_batch(
            spark,
            args.tables,
            args.out,
            rate=args.rate,
            as_of=args.as_of,
            fmt=args.format,
            partition_by_month=args.partition_by_month,
            input_fmt=args.input_format,
        )
        print(f"unified ledger: {out.count()} rows written to {args.out}")
    elif args.job == "train":
        from duebook.operators.training import SourceMapping
        from duebook.plans.modelling_jobs import run_train_evaluate_rank, run_training

        if args.sources:
            mappings = [SourceMapping(**m) for m in json.load(args.sources)]
            out = run_training(spark, args.tables, args.out, mappings, seed=args.seed, input_fmt=args.input_format)
        else:
            out = run_train_evaluate_rank(
                spark, args.tables, args.out, seed=args.seed, as_of=args.as_of, input_fmt=args.input_format
            )
        for row in out.collect():
            print(row.asDict())
    elif args.job == "score":
        from duebook.plans.modelling_jobs import run_scoring

        out = run_scoring(
            spark, args.tables, args.model, args.out, as_of=args.as_of, input_fmt=args.input_format, fmt=args.format
        )
        print(f"new accounts: {out.count()} scores written to {args.out}")
    elif args.job == "ask":
        from duebook.plans.question_jobs import ask_one_question

        print(ask_one_question(spark, args.tables, args.question, as_of=args.as_of).first()["answer"])
    elif args.job == "report":
        from duebook.operators import portfolio
        from duebook.plans.ledger_jobs import CUBE_TABLE
        from duebook.sources.workspace import current_table

        for row in getattr(portfolio, args.name)(current_table(spark, f"{args.out}/{CUBE_TABLE}")).collect():
            print(row.asDict())
    else:
        from duebook.plans.strategy_jobs import run_recovery_strategy

        for row in run_recovery_strategy(spark, args.tables, args.out, args.input_format).orderBy("cutoff").collect():
            print(row.asDict())


if __name__ == "__main__":
    main()

"""Streaming jobs: arrival in batches, replay, restart and late records."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from duebook.operators import ledger as L
from duebook.operators import portfolio as P
from duebook.plans.inputs import REPORT_AS_OF, ledger_input, registry_input
from duebook.schemas import DEBTOR_LEDGER_SCHEMA
from duebook.streaming.ledger_stream import (
    LedgerUpsert,
    critical_alert_stream,
    file_stream,
    persisted_registry,
    start_file_sink,
    start_monthly_pnl,
)


def _deliver(spark, df, folder, name):
    """Write one delivery file into a landing folder."""
    tmp = os.path.join(folder, "_staging_" + name)
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.rename(os.path.join(tmp, part), os.path.join(folder, name + ".parquet"))


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def _batches(spark, folder):
    """The ledger split into three deliveries: newest first, then oldest, then the rest."""
    led = ledger_input(spark, folder)
    bounds = led.select(F.percentile_approx("received_at", [0.33, 0.66]).alias("b")).first()["b"]
    newest = led.where(F.col("received_at") >= bounds[1])
    oldest = led.where(F.col("received_at") < bounds[0])
    middle = led.where((F.col("received_at") >= bounds[0]) & (F.col("received_at") < bounds[1]))
    return led, [newest, oldest, middle]


def test_upsert_in_any_order_with_replay_and_restart(spark, sf_small, tmp_path):
    led, batches = _batches(spark, sf_small)
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    registry = persisted_registry(registry_input(spark, sf_small))
    table = LedgerUpsert(spark, str(tmp_path / "table"), registry, as_of=REPORT_AS_OF)
    ckpt = str(tmp_path / "ckpt")
    for i, b in enumerate(batches[:2]):
        _deliver(spark, b, landing, f"d{i}")
    stream = file_stream(spark, landing, DEBTOR_LEDGER_SCHEMA, "d*.parquet", max_files_per_trigger=1)
    _run(table.start(stream, ckpt))
    # Restart from the checkpoint after a new delivery, then replay a batch id.
    _deliver(spark, batches[2], landing, "d2")
    stream = file_stream(spark, landing, DEBTOR_LEDGER_SCHEMA, "d*.parquet", max_files_per_trigger=1)
    _run(table.start(stream, ckpt))
    table.merge(batches[2], 2)
    expected = L.unified_ledger(L.latest_versions(led), registry_input(spark, sf_small), as_of=REPORT_AS_OF,
                                keep=("received_at",))
    got = table.table()
    assert got.count() == led.select("debtor_id").distinct().count()
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect()))
    registry.unpersist()


def test_alerts_once_across_redeliveries_and_restarts(spark, sf_small, tmp_path):
    led, batches = _batches(spark, sf_small)
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    registry = persisted_registry(registry_input(spark, sf_small))
    out, ckpt = str(tmp_path / "alerts"), str(tmp_path / "ckpt")
    _deliver(spark, batches[0], landing, "d0")
    _deliver(spark, batches[0], landing, "d0_again")  # a whole re-delivery
    stream = critical_alert_stream(file_stream(spark, landing, DEBTOR_LEDGER_SCHEMA, "d*.parquet", 1), registry,
                                   as_of=REPORT_AS_OF)
    _run(start_file_sink(stream, out, ckpt))
    for i, b in enumerate(batches[1:], start=1):
        _deliver(spark, b, landing, f"d{i}")
    stream = critical_alert_stream(file_stream(spark, landing, DEBTOR_LEDGER_SCHEMA, "d*.parquet", 1), registry,
                                   as_of=REPORT_AS_OF)
    _run(start_file_sink(stream, out, ckpt))
    got = spark.read.parquet(out)
    expected = (
        L.unified_ledger(led, registry, as_of=REPORT_AS_OF, keep=("received_at",))
        .where("critical_alert")
        .select("debtor_id", "received_at")
        .distinct()
    )
    assert got.count() == got.select("debtor_id", "received_at").distinct().count()
    assert Counter(map(tuple, got.select("debtor_id", "received_at").collect())) == Counter(map(tuple, expected.collect()))
    registry.unpersist()


def test_monthly_pnl_counts_late_records_without_double_counting(spark, sf_small, tmp_path):
    led, batches = _batches(spark, sf_small)
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    out, ckpt = str(tmp_path / "pnl"), str(tmp_path / "ckpt")
    _deliver(spark, batches[0], landing, "d0")
    registry = persisted_registry(registry_input(spark, sf_small))
    _run(start_monthly_pnl(file_stream(spark, landing, DEBTOR_LEDGER_SCHEMA, "d*.parquet", 1), registry, out, ckpt))
    for i, b in enumerate(batches[1:], start=1):
        _deliver(spark, b, landing, f"d{i}")
    _run(start_monthly_pnl(file_stream(spark, landing, DEBTOR_LEDGER_SCHEMA, "d*.parquet", 1), registry, out, ckpt))
    _run(start_monthly_pnl(file_stream(spark, landing, DEBTOR_LEDGER_SCHEMA, "d*.parquet", 1), registry, out, ckpt))
    expected = P.monthly_pnl(led.withColumn("net_profit", L.net_profit_col()))
    assert Counter(map(tuple, spark.read.parquet(out).collect())) == Counter(map(tuple, expected.collect()))


def test_streamed_answers_equal_batch_answers(spark, sf_small):
    from duebook.plans.question_jobs import answer_questions
    from duebook.streaming.jobs import streaming_question_answers

    streamed = Counter(map(tuple, streaming_question_answers(spark, sf_small).collect()))
    batch = Counter(map(tuple, answer_questions(spark, sf_small).collect()))
    assert streamed == batch


def test_streamed_scores_equal_batch_scores(spark, sf_small):
    from duebook.plans.modelling_jobs import score_new_accounts
    from duebook.streaming.jobs import streaming_new_account_scoring

    streamed = Counter(map(tuple, streaming_new_account_scoring(spark, sf_small).collect()))
    batch = Counter(map(tuple, score_new_accounts(spark, sf_small).collect()))
    assert streamed == batch


def test_alert_dedup_with_a_horizon_still_emits_each_record_once(spark, sf_small, tmp_path):
    led, batches = _batches(spark, sf_small)
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    registry = persisted_registry(registry_input(spark, sf_small))
    out, ckpt = str(tmp_path / "alerts"), str(tmp_path / "ckpt")
    _deliver(spark, batches[1], landing, "d0")
    _deliver(spark, batches[1], landing, "d1")  # the same delivery again, within the horizon
    _deliver(spark, batches[2], landing, "d2")
    stream = critical_alert_stream(
        file_stream(spark, landing, DEBTOR_LEDGER_SCHEMA, "d*.parquet", 1), registry, as_of=REPORT_AS_OF,
        dedup_horizon="3650 days",
    )
    _run(start_file_sink(stream, out, ckpt))
    got = spark.read.parquet(out)
    expected = (
        L.unified_ledger(batches[1].unionByName(batches[2]), registry, as_of=REPORT_AS_OF, keep=("received_at",))
        .where("critical_alert")
        .select("debtor_id", "received_at")
        .distinct()
    )
    assert Counter(map(tuple, got.select("debtor_id", "received_at").collect())) == Counter(map(tuple, expected.collect()))
    registry.unpersist()


def test_upsert_keeps_old_and_new_debtors_after_a_restart_with_a_new_checkpoint(spark, sf_small, tmp_path):
    registry = persisted_registry(registry_input(spark, sf_small))
    table = LedgerUpsert(spark, str(tmp_path / "table"), registry, as_of=REPORT_AS_OF, compact_every=2)
    led, batches = _batches(spark, sf_small)
    for i, b in enumerate(batches):
        table.merge(b, i)
    new = led.limit(1).withColumn("debtor_id", F.lit(-9).cast("long"))  # a debtor made up for this test
    table.merge(new, 0)
    ids = {r[0] for r in table.table().select("debtor_id").collect()}
    assert ids == {r[0] for r in led.select("debtor_id").collect()} | {-9}
    registry.unpersist()


def test_streams_read_every_file_of_a_table_stored_as_a_folder(spark, sf_small, tmp_path):
    from duebook.streaming import jobs

    for name in ("debtor_ledger", "risk_registry", "new_accounts", "portfolio_questions"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (jobs.unified_ledger_upsert, jobs.streaming_critical_alerts, jobs.streaming_monthly_pnl,
                jobs.streaming_question_answers, jobs.streaming_new_account_scoring):
        one_file, three_files = job(spark, sf_small), job(spark, str(tmp_path))
        assert one_file.count() > 0
        assert Counter(map(tuple, three_files.collect())) == Counter(map(tuple, one_file.collect())), job.__name__


def test_scoring_stream_rejects_a_file_that_lacks_columns(spark, sf_small, tmp_path):
    import pytest

    from duebook.streaming.jobs import streaming_new_account_scoring

    accounts = spark.read.parquet(f"{sf_small}/new_accounts.parquet")
    accounts.drop("original_debt", "debtor_name").write.parquet(str(tmp_path / "new_accounts.parquet"))
    with pytest.raises(Exception, match="debtor_name, original_debt"):
        streaming_new_account_scoring(spark, str(tmp_path))


def test_a_backlog_is_scored_in_bounded_batches_up_to_the_broken_file(spark, sf_small, tmp_path):
    import pytest

    from duebook.operators.model import FIXED_SCORING_MODEL
    from duebook.schemas import MASTER_LEDGER_SCHEMA
    from duebook.streaming.ledger_stream import start_new_account_scores, table_stream

    accounts, table = spark.read.parquet(f"{sf_small}/new_accounts.parquet"), str(tmp_path / "new_accounts.parquet")
    accounts.repartition(4).write.parquet(table)
    for name in os.listdir(table):
        os.utime(os.path.join(table, name), (1_700_000_000, 1_700_000_000))
    accounts.drop("debtor_name").coalesce(1).write.mode("append").parquet(table)
    arrivals = table_stream(spark, str(tmp_path), "new_accounts", MASTER_LEDGER_SCHEMA, files_at_once=2)
    query = start_new_account_scores(arrivals, FIXED_SCORING_MODEL, REPORT_AS_OF, str(tmp_path / "scores"), str(tmp_path / "checkpoint"))
    with pytest.raises(Exception, match="new accounts batch 2.*debtor_name"):
        query.awaitTermination()
    assert sorted(os.listdir(tmp_path / "scores")) == ["batch=0", "batch=1"]
    assert spark.read.parquet(str(tmp_path / "scores")).count() == accounts.count()

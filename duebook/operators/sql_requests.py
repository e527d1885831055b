"""SQL written by an assistant or another outsider, run only if it does nothing but read the ledger view."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.errors import ParseException, PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from duebook.operators.portfolio import LEDGER_VIEW, register_ledger_view

#: Lines of a parsed plan that read something, and the name of what they read.
_READS = re.compile(r"^[\s:|+-]*'?UnresolvedRelation \[(.*?)\]", re.MULTILINE)
_NAMED = re.compile(r"^[\s:|+-]*'?(?:CTE|UnresolvedWith) \[(.*?)\]", re.MULTILINE)
#: Table functions may read anything.
_HIDDEN = re.compile(r"^[\s:|+-]*'?(UnresolvedTableValuedFunction|UnresolvedTVF\w*)", re.MULTILINE)
#: Functions that call any Java method, and the clause that computes a name. A plan may shorten long lists, the query doesn't.
_UNSAFE = re.compile(r"\b((?:try_)?reflect|java_method|identifier)\b", re.IGNORECASE)


def refusal(spark: SparkSession, query: str, view: str = LEDGER_VIEW) -> str | None:
    """Why ``query`` may not run, or None if it is a single query that reads no table or file but the view.

    Nothing is executed. A query must still be one when it stands in
    parentheses, which leaves out commands and several statements at once;
    the tables it reads are taken from its parsed plan. A name that the query
    gives to a part of itself is fine unless a table has that name as well.
    """
    try:
        plans = spark.sql(f"EXPLAIN EXTENDED SELECT * FROM (\n{query}\n)").first()[0]
        spark.sql(f"EXPLAIN EXTENDED {query}")
    except ParseException:
        return "it is not a single query"
    if unsafe := _UNSAFE.search(query):
        return f"it uses {unsafe[1]}"
    if hidden := _HIDDEN.search(plans):
        return f"it reads through {hidden[1]}"
    own = {name.strip().lower() for names in _NAMED.findall(plans) for name in names.split(",")}
    for name in _READS.findall(plans):
        if name.lower() != view and (name.lower() not in own or spark.catalog.tableExists(f"`{name}`")):
            return f"it reads {name}"
    return None


def run_requests(
    spark: SparkSession, ledger: DataFrame, requests: Sequence[str]
) -> tuple[list[tuple[int, str, int | None, str | None]], dict[int, DataFrame]]:
    """Runs each request against ``ledger`` as the SQL view ``ledger``.

    Returns, numbered from 1, (request, status, rows, reason) and the result
    tables of those that ran. A refused request has no effect; one that fails
    does not stop the others.
    """
    view = register_ledger_view(ledger)
    report, results = [], {}
    for number, query in enumerate(requests, 1):
        reason = refusal(spark, query, view)
        if reason:
            report.append((number, "refused", None, reason))
            continue
        try:
            result, rows = spark.sql(query), Observation()
            # A count alone would leave out columns, and with them the errors they may hold.
            result.observe(rows, F.count(F.lit(1)).alias("n")).write.format("noop").mode("overwrite").save()
            report.append((number, "ran", rows.get["n"], None))
            results[number] = result
        except PySparkException as error:
            report.append((number, "failed", None, str(error).splitlines()[0]))
    return report, results

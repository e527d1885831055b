"""duebook: debt-portfolio risk analytics on Spark.

The package turns a debtor ledger, an external risk registry and several
repayment histories into a unified risk ledger, collection notices,
portfolio reports, a repayment model with account rankings, a recovery
strategy cost-benefit study and answers to portfolio questions.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so they compose with ``DataFrame.transform`` and
let Catalyst prune columns, push filters into the scans and plan the
shuffles. The layout:

* ``duebook.sources``   - table readers, column contracts, CSV I/O, job folders
* ``duebook.functions`` - column expressions shared by the operators
* ``duebook.operators`` - the ledger, report, notice, training, model,
  ranking, strategy and question operators
* ``duebook.plans``     - whole jobs and ready-made queries that read a
  folder of tables
* ``duebook.streaming`` - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"

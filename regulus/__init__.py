"""Regulatory reporting on banking ledgers, expressed as Spark DataFrame jobs.

The package reads the core banking extract (ledger, accounts, customers,
branches and branch operational details), builds the customer transaction
extract for anti-money-laundering review and the per-branch summary for
regulators, checks and reconciles both against their sources, and publishes
them as tables that can be reloaded safely.

Layout:

* ``regulus.sources``   declared source models, readers, staging and publishing
* ``regulus.functions`` column expressions shared by the reports
* ``regulus.operators`` reusable DataFrame operators (skew-aware joins, bag diffs)
* ``regulus.plans``     the reports, checks, profiles and batch jobs
* ``regulus.streaming`` the reports kept current over a streamed ledger
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

"""vatledger: value-added-tax returns computed as Spark DataFrame jobs.

Every public function takes DataFrames (or a :class:`~vatledger.sources.ledger.Ledger`
bundle) and returns a DataFrame without triggering an action, so the same code runs
one company's two-month return or every company's full history on a cluster.
"""

__version__ = "0.1.0"

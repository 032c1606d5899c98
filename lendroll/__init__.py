"""lendroll: consumer-credit risk analytics on Apache Spark.

Rolls application, bureau, previous-loan and monthly ledger tables up into
per-applicant feature tables, derives payment-behaviour features from card
statements, profiles and prepares tables, trains and stacks MLlib
classifiers, scores portfolios into risk bands and reports evaluation
metrics and feature attributions -- all as Spark DataFrame jobs.
"""

__version__ = "0.1.0"

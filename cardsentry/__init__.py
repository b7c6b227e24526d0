"""cardsentry: card-payment fraud analytics on Spark.

Batch and streaming jobs that load and validate payment data, derive
per-customer velocity and risk features, evaluate and train fraud
classifiers, score payments through a two-tier block-or-challenge cascade,
keep an idempotent ledger and per-merchant time rollups, and place
customers in regions -- all as DataFrame and Spark SQL plans.
"""

__version__ = "0.1.0"

"""cellflow: Spark batch and streaming analytics for mobile-network pings and card payments.

The package turns tower pings and cashless payment logs into hourly and daily tables per
tower, register and subscriber, samples reference lists uniformly or by weight, generates
reproducible synthetic events, and audits the quality of inputs and outputs. Everything is
expressed with DataFrame operations so that Catalyst plans the work and Spark distributes it.

Subpackages:
    functions  - Column expressions (time buckets, money in cents, reproducible draws).
    sources    - Checked readers, Parquet publishing, commit markers, reference checks.
    operators  - DataFrame transformations: hourly/daily aggregates, sampling, synthesis,
                 quality audits, analytics.
    plans      - Jobs that chain operators through written tables (generation, processing,
                 daily runs, partitioned reprocessing, backfills, incremental refresh).
    streaming  - Structured Streaming versions of the hourly tables, dedupe and audits.
"""

__version__ = "0.1.0"

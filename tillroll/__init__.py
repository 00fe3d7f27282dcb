"""tillroll: retail order-line analytics on Spark DataFrames.

Every operator is a lazy ``DataFrame -> DataFrame`` function made of built-in
Spark expressions, so the same code runs on a laptop and on a cluster. The
subpackages are:

* ``tillroll.functions`` - column expressions (trimming, strict date parsing,
  guarded ratios, half-to-even rounding, exact money sums).
* ``tillroll.sources``   - readers for landed order lines, legacy CSV exports,
  restatements, and the writers for result tables.
* ``tillroll.operators`` - cleaning, quality checks, summaries, distributions,
  trends, ranking, RFM scoring, cohorts, enrichment joins and corrections.
* ``tillroll.plans``     - the four batch stages and the whole pipeline.
* ``tillroll.streaming`` - incremental loading and continuously maintained
  aggregates on Structured Streaming.
* ``tillroll.jobs``      - one ``(spark, data_dir) -> DataFrame`` entry point per
  published result.
"""

__version__ = "0.1.0"

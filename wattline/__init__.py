"""wattline: fleet power telemetry on Spark.

Desktop agents sample their hardware, estimate power draw and post readings to
an ingest service; a forecaster predicts fleet power and CO2.  This package
re-expresses that data work as Spark DataFrame jobs:

* ``functions``  column expressions shared by the jobs (time parsing, power
  models, hashing, rounding, class schedule).
* ``sources``    table loading, JSON request parsing, CSV backups, snapshot
  tables and the model store.
* ``operators``  DataFrame -> DataFrame transformations (estimation, cleaning,
  validation, folds, series, reports, models).
* ``plans``      end-to-end chains of operators (ingest, sample processing,
  training, forecasting).
* ``streaming``  Structured Streaming versions of the continuous jobs.
* ``jobs``       entry points ``(spark, root) -> DataFrame`` that read the
  tables stored under ``root`` and run one job with its default parameters.
"""

__version__ = "0.1.0"

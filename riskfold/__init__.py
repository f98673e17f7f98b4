"""riskfold: credit-risk feature engineering and scorecard modelling on Spark.

The library turns monthly account histories and application aggregates into
model features, bins them by best Kolmogorov-Smirnov split, encodes them as
weight of evidence, selects them by information value and correlation, trains
logistic and gradient-boosted models with ``pyspark.ml`` and reports
confusion metrics, AUC, KS and population stability as DataFrames.

Sub-packages:

* ``functions``  column expressions (dates, codes, ratios, hashing, rounding)
* ``sources``    declared table schemas, text readers and atomic table stores
* ``operators``  DataFrame -> DataFrame steps (roll-ups, binning, WOE, ...)
* ``plans``      whole jobs over a folder of tables, one function per job
* ``streaming``  Structured Streaming jobs (panel upsert, score monitoring)
"""

__version__ = "0.1.0"

"""quarry: batch and streaming data jobs on Spark DataFrames.

Four workloads share one package:

* sparse integer matrix products from raw text lines,
* frequent itemset mining over shopping baskets (level-wise Apriori and
  the two-pass SON scheme),
* two-headed multinomial Naive Bayes over labelled hotel reviews,
* trip-record analytics: typed loading, rule-based cleaning, interquartile
  outlier fences, descriptive statistics and a kernel regression of tips.

Operators are plain functions from DataFrames to DataFrames and chain with
``DataFrame.transform``.  Query plans in :mod:`quarry.plans` bind them to the
tables of a data folder.
"""

__version__ = "0.1.0"

"""starloom: classify irregular multi-band time series (light curves) on Spark.

Long observation tables become per-object statistics, ordered-series
features and binned tensors; MLlib classifiers are trained with stratified
folds and a class-weighted log loss; large tables are scored in batch or as
arriving files, with fold ensembles and an unknown-class score.
"""

__version__ = "0.1.0"

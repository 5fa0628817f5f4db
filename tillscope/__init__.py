"""tillscope: point-of-sale receipt analytics and product segmentation on Spark.

The package turns raw till receipt logs into an audited table of sales lines,
derives per-product volume, price, discount and seasonality features, groups
products into behavioural segments with K-Means (choosing the number of
segments by silhouette, excise goods apart) and returns segment profiles,
rankings, distributions, correlations and PCA projections as DataFrames.

Layout:

* ``functions`` - column expressions (text decoding, amounts, flags, times).
* ``sources``   - receipt-log listings, decoding and stage-table IO.
* ``operators`` - DataFrame-to-DataFrame operators: extraction, cleaning,
  features, reports, scaling, K-Means, silhouette, PCA, segmentation.
* ``plans``     - whole jobs over a data folder, including the stage writers.
* ``streaming`` - incremental and streaming ingestion of receipt logs.
"""

__version__ = "0.1.0"

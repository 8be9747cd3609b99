"""routewise: payment-routing analytics on Spark.

Card payments are attempted through one of several payment service
providers (PSPs).  The package turns raw attempt data into purchases,
features, per-provider success models, routing decisions and reports,
expressed as Spark DataFrame plans so that the same code runs on a laptop
and on a cluster.

Sub-packages
------------
functions   column expressions (time keys, fees, scoring, the routing rule)
sources     table readers, sheet ingest, history and snapshot stores
operators   DataFrame -> DataFrame building blocks (purchases, features,
            sampling, metrics, routing, drift)
models      distributed model fitting (logistic, trees, kernel, forest,
            Lasso, PCA, Shapley attributions)
plans       complete jobs over the stored tables, one function per job
streaming   Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"

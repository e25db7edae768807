"""Customer analytics and segmentation on Spark.

The package turns a shop's raw event log into per-user activity metrics,
derives recency / frequency / monetary (RFM) features, trains and evaluates
k-means segmentations, and assigns new customers to segments.  Every step is
a DataFrame-to-DataFrame function so that user-level rows stay on the
cluster; only bounded results (model centres, scaling statistics, scores per
k) ever reach the driver.

Sub-packages:

* ``functions``  column expressions shared by the operators
* ``sources``    readers and writers: event tables, metrics exports, model
                 tables, atomic table replacement
* ``operators``  cleaning, metrics, RFM, scaling, clustering, evaluation
* ``plans``      end-to-end jobs built from the operators
* ``streaming``  incremental versions of the cleaning, metrics and scoring jobs
"""

__version__ = "0.1.0"

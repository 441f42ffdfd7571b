"""faresight: customer segmentation for a travel-booking site, built on Spark.

The library turns four booking tables (users, sessions, flights, hotels) into one
feature row per active customer, assigns rule-based perks and booking segments,
scores customer value, groups customers with PCA, k-means and DBSCAN, checks those
groups with silhouette and nearest-neighbour diagnostics, and exports the results.

Every operator is a ``DataFrame -> DataFrame`` function; the jobs in
``faresight.plans`` wire them together over tables read by ``faresight.sources``.
"""

import sys

from pyspark import cloudpickle

from faresight.config import SegmentationConfig

# The NumPy kernels that run inside mapInPandas are shipped with each task by
# value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["SegmentationConfig"]

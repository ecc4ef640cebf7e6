"""Models over sessions and days: features, anomalies, classes, clusters and the cost trend.

Every fit is a distributed Spark job over the session table; only model
parameters (centres, node arrays, eigenvectors, fitted coefficients) reach the
driver, and every result is keyed by ``session_id`` or date. Functions that run
in tasks are shipped by value, so executors need only NumPy, pandas and PyArrow.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

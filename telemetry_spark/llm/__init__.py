"""Operators that prepare text corpora for language-model training.

Every module holds one operator over DataFrames; :mod:`queries` applies them to
the tables of a store folder. The Python that runs inside tasks is shipped to
the executors by value, so they need NumPy, pandas, PyArrow and the tokenizer
libraries, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""kvarn: table analytics on Spark DataFrames.

Six workloads, each expressed as functions from DataFrames to DataFrames:

* bookshop reports, validation and stock maintenance (``plans.bookstore``),
* member-register cleaning (``plans.members``),
* exploratory profiling (``operators.profile``),
* least-squares regression with inference (``operators.regression``),
* nearest-neighbour classification (``operators.classify``),
* content-based film recommendation (``operators.recommend``).

Building blocks live in ``functions`` (column expressions), ``operators``
(DataFrame transformations), ``sources`` (readers and writers) and
``streaming`` (incremental versions of the batch jobs).  ``plans`` binds them
to the bookshop and film tables.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run inside Python tasks (mapInPandas bodies, pandas UDFs) travel
# by value, so executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__all__ = ["functions", "operators", "sources", "plans", "streaming"]

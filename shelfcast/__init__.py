"""shelfcast: demand planning and replenishment as Spark DataFrame jobs.

Every operator takes DataFrames covering the whole catalogue and returns a
DataFrame; nothing loops over products on the driver.  The package is split
into:

* ``sources``   – table schemas, readers, validation and sinks
* ``functions`` – reusable Column expressions (normal distribution, t-test,
  calendar helpers)
* ``operators`` – domain operators (series, features, policy, replenishment,
  forecasting, seasonality, scenarios, cannibalization, reporting)
* ``plans``     – end-to-end jobs that read a table folder and compose operators
* ``streaming`` – Structured Streaming versions of the recurring jobs
"""

import sys

from pyspark import cloudpickle

from shelfcast.config import Settings

# Functions of this package that run inside Python workers (grouped pandas
# operators) are shipped by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["Settings"]

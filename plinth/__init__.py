"""plinth: Spark-native cleaning, profiling and modelling of property listings.

The package is organised the way a Spark job is written:

* ``sources``   -- readers and writers (Parquet tables, text lines, CSV, key/value reports)
* ``functions`` -- column expressions (CSV field splitting, blank tests, unit conversion,
                   seeded randomness) that stay inside whole-stage code generation
* ``operators`` -- schema-generic ``DataFrame -> DataFrame`` operators (audits, quantiles,
                   outliers, profiles, ordering, least squares)
* ``plans``     -- the listing jobs composed from them, each a function ``(spark, data_dir)``
* ``streaming`` -- Structured Streaming versions of the ingest and audit jobs
"""

import sys

from pyspark import cloudpickle

# Python that runs inside tasks (pandas batch functions) is shipped with the task by value,
# so executors run it without an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

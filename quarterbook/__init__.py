"""Spark jobs for the quarterly claims expenses of health-plan operators.

Package layers, from lowest to highest:

``functions``  column expressions: money, tax ids, periods, headers, delimited text, links
``storage``    staging tables, versioned output folders and the warehouse
``operators``  generic DataFrame operators: skew-safe lookups, global ranks, upserts, graph traversals
``sources``    readers for tables, directory trees, ZIP archives, CSV dialects and workbooks
``sinks``      writers for delivery CSV, partitioned Parquet and extracted files
``plans``      business rules, implemented as DataFrame transformations
``models``     forecasting, peer groups and an account description classifier
``jobs``       batch jobs that run plans and publish their outputs
``streaming``  the same business rules, applied incrementally as files arrive
``queries``    every job and report as a function of a SparkSession and a table directory
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side Python helpers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

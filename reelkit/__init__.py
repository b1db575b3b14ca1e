"""reelkit: the data side of a movie recommender, written as Spark jobs.

Ingest and validate rating, watch and request events; build rating, item and
user tables; split; fit popularity, item-based and ALS models; recommend in
bulk; evaluate offline and online; analyse experiments; and report on drift,
provenance and service health.  Every operator takes and returns DataFrames.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions that run in Python workers (pandas UDFs, grouped-map and state
# functions) travel with the job by value, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

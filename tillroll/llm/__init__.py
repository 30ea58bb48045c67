"""Preparing text corpora for language-model training.

Duplicate removal, filtering, scoring, source mixing and tokenisation of
document tables, as Spark jobs. Each module holds one operator with its own
interface and a job of ``(spark, tables_dir)`` that applies it to a stored
table.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the job, so workers need not have
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

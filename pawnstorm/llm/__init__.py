"""Preparation of language-model training data: filters, duplicate search, scoring and tokens.

Every operator takes DataFrames and parameters and returns a DataFrame; the
function with ``(spark, tables_dir)`` at the end of a module applies it to a
whole table of a tables folder. Nothing else in the library imports this
subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions of this subpackage travel to the executors with each task, so the
# library need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

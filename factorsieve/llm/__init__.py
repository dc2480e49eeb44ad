"""Prepare text corpora for language model training: filter, deduplicate, decontaminate, mix and shard.

Operators take and return DataFrames; ``queries`` applies each one to the tables in a directory. Unless
documented otherwise, an operator preserves all input rows and columns and adds its output columns.
An output column overwrites an input column of the same name, and no other column names are reserved.
"""

from pyspark import cloudpickle

import factorsieve

# Pickle UDF code by value, so executors need NumPy, PyArrow and xxhash installed but not this package.
cloudpickle.register_pickle_by_value(factorsieve)

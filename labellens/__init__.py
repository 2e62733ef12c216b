"""Train multi-label text classifiers on Spark and analyse their errors."""

import sys

from pyspark import cloudpickle

from labellens.spec import TOXIC_COMMENTS, LabelSpec

__all__ = ["TOXIC_COMMENTS", "LabelSpec"]

# Pickle the few helpers used in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

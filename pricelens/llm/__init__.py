"""Operators that prepare text for language-model training: fingerprints,
near-duplicate removal, chat formatting, packing, quality and secret filters,
source mixing, language-model scoring and exact vector search.

Nothing else in the library imports this package."""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their code, so executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

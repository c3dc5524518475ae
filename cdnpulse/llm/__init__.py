"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface, plus the query that applies
it to the `documents` (or `pages`) table of a data folder.
"""

import sys

from pyspark import cloudpickle

# Tasks carry these modules' functions with them, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

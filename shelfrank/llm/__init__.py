"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator and the query that runs it over a whole table.  Python
functions of this subpackage travel to the executors by value, so executors need the
libraries they use but no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare a text corpus for training a language model.

They filter, deduplicate, search, mix and pack documents. Nothing else in the library depends on
this package; `queries` applies each operator to a directory of tables.
"""

from pyspark import cloudpickle

import starmart

# Pickle the library by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(starmart)

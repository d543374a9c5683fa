"""Operators that turn a text corpus into training data. Nothing else in the library depends on them.

Document operators read the `doc_id` and `text` columns and ignore all others, regardless of name.
`queries` applies each operator to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle the array helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

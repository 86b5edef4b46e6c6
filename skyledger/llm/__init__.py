"""Operators that turn web pages, documents and conversations into training data for language models.

Documents are DataFrames with a bigint ``doc_id`` and a string ``text``. A *word* is a run of characters other than
space, tab, line feed, vertical tab, form feed and carriage return.

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize helpers with the tasks that use them, so executors need this package's dependencies but not the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

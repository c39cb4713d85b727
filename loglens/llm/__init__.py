"""Operators that turn a table of documents into training data for language models.

Nothing else in the library depends on this package.
"""

from pyspark import cloudpickle

import loglens

# Pickle the library by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(loglens)

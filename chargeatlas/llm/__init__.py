"""Text preprocessing for language-model training: archiving, scanning, filtering, deduplication and mixing.

The operators take documents as a DataFrame with an integer ``doc_id`` and a ``text`` column. Both may contain nulls
or duplicates. Any other columns, regardless of name, are ignored by reports and passed through unchanged by filters.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

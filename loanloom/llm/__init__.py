"""Text preprocessing for language-model training: filtering, deduplication, scoring, formatting and mixing.

Documents are rows with an integer `doc_id` and a `text`. Words are delimited by ASCII whitespace, and lines
by line feeds.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

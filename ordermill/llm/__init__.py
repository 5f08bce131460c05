"""Text preprocessing for language-model training: filtering, deduplication, decontamination, scoring and tokenisation.

Document operators read the ``doc_id`` and ``text`` columns and ignore all others,
regardless of name. Operators that return documents pass the other columns through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

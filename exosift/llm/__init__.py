"""Operators that turn a text corpus and its embeddings into training data for language models.

Documents have an integer ``doc_id`` and a ``text``; vectors have an integer ``vec_id`` and an
``embedding``. Spark handles partitioning and shuffling, and NumPy does the computation in each task.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed. Task code
# must therefore not depend on the rest of exosift.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Jobs that prepare text corpora for language-model training.

Each module holds one operator with a general interface on DataFrames and a
job function of ``(spark, tables_dir)`` that applies it to the corpus tables
``documents``, ``pages``, ``embeddings``, ``benchmark`` and ``labels``.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with them, so executors don't need this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

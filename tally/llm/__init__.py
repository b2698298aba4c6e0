"""Operators that prepare text and embeddings for training language models.

Each module holds one operator; :mod:`tally.llm.queries` applies them to a
folder of tables. Functions that run inside Spark tasks are shipped by value,
so executors need numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

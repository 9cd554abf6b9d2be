"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface over DataFrames;
:mod:`tillbook.llm.jobs` applies them to the corpus tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their job, so executors need
# numpy and pyarrow but no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

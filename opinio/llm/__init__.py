"""Operators for preparing text corpora that language models are trained on.

Each module holds one operator; ``queries`` applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their code, so that the package
# need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

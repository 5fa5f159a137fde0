"""Preparing text, chats and vectors for training language models.

Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Tasks receive this subpackage's functions by value, so workers need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

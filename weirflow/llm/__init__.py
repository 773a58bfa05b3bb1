"""Operators that turn raw pages, documents and conversations into training data.

Nothing else in the library imports this package. Its Python functions are pickled by value, so
executors need numpy, pyarrow, xxhash and tokenizers installed, but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

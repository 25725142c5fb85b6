"""Text corpus preprocessing for language model training.

Nothing else in the library imports this package. Its task code is pickled by value, so executors
need NumPy, PyArrow, ``tokenizers``, ``sentencepiece`` and ``zstandard``, but not the library
itself.
"""

import sys

from pyspark import cloudpickle

from wattledger.sources import file_tasks

cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(file_tasks)

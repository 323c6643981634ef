"""Text corpus preprocessing for language model training. Not imported by the rest of the library.

Spark partitions, shuffles and joins the corpus; NumPy processes one block of documents at a time.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

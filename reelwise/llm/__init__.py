"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with the columns ``doc_id`` and ``text``, and share these conventions:

* A null text is treated as empty. A null ``doc_id`` is a valid id and sorts last.
* Texts are never truncated. Tasks process a few megabytes at a time, or a single text if it is larger.
* Empty input produces an empty result.
* Other input columns are never read. When they are passed through, a result column overwrites one of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

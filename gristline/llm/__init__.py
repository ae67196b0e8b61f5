"""Text corpus preprocessing for language model training.

The operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, null text is treated as empty, duplicate rows are treated as separate documents, and
empty input produces empty output. Input text is never truncated. Other columns may have any name,
but are overwritten if they share a name with an output column.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

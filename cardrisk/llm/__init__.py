"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package. Its operators take *documents*: DataFrames
with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

* a *word* is a run of characters other than ASCII whitespace, and null text is treated as empty;
* texts are never truncated, and an empty input DataFrame produces an empty output;
* output columns overwrite input columns of the same name; other columns don't affect the result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only the third-party dependencies, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

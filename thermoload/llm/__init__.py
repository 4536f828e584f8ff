"""Operators that prepare a text corpus for language model training.

Each takes a DataFrame of documents with an integer ``doc_id`` and a ``text``. Unless documented
otherwise, it returns one row per input row, with the result columns added:

* a result column overwrites an input column of the same name; other columns are unchanged;
* null text is treated as an empty string, and texts are never truncated;
* ids may be null or duplicated. Rows with the same id and text get the same results;
* empty input produces an empty DataFrame with the usual output schema.

The rest of the library doesn't depend on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

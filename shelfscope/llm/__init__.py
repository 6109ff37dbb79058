"""Text corpus preparation for language-model training.

Operators take a DataFrame of documents with `doc_id` and `text` columns. Unless stated otherwise:

- a word is a run of characters other than ASCII whitespace, and null text is treated as empty;
- texts are never truncated;
- empty input yields an empty result with the usual schema;
- output columns overwrite input columns of the same name; other extra columns have no effect.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

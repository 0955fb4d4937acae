"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with an integer `doc_id` and a string `text`. Unless its
docstring says otherwise, an operator handles edge cases as follows:

- null text is treated as an empty string, and text is never truncated;
- every input row produces its own result, including duplicate rows and rows with a null id;
- an empty input produces an empty output with the usual schema;
- extra columns are ignored or passed through, and any named like an output column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

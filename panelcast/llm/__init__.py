"""Operators that turn a text corpus into training data for language models.

Unless noted otherwise, operators take a DataFrame with a long ``doc_id`` and a string ``text``:

- Rows with a null id are ignored, and null text is treated as an empty string.
- Rows are deduplicated by id, keeping the row whose text sorts first.
- Texts of any length are processed without truncation. Empty input produces empty output.
- Other columns never affect the result, regardless of name. Filters pass them through unchanged.

The package is pickled by value, so it does not have to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

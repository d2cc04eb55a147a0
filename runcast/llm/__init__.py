"""Operators that prepare a text corpus for training language models.

Most take a DataFrame of documents with an integer ``doc_id`` and a ``text``; three take embeddings or conversations.
Unless documented otherwise:

- the output has one row per input row, so empty input produces empty output;
- null text is treated as empty, and long text is never truncated;
- null ids are preserved, and sort first where order matters;
- other columns are ignored, regardless of their names and values.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the code with each task, so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

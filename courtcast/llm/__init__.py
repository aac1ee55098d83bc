"""Operators that turn raw text into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- each row is a separate document, even if its ID is null or duplicated;
- other columns are ignored, regardless of their names;
- an empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that turn a raw corpus into training data for language models.

Inputs are documents (``doc_id``, ``text``, ``source``), embeddings (``vec_id``, ``embedding``) or
pages (``page_id``, ``url``, ``html``). Other columns are ignored regardless of name; operators that
return input rows pass those columns through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that turn raw text, pages and vectors into language-model training data.

Each module holds one operator with its own general interface; ``queries`` has
the runnable jobs over a folder of landed tables. Nothing outside this
subpackage imports it. Code that runs inside tasks is pickled by value, so the
workers need no installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

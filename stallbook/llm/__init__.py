"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with `doc_id` and `text` columns. The rest of the library does not depend on this
package. See README.md in this directory for the list of operators and usage examples.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need its dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

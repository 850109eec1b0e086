"""Operators that prepare a text corpus for training language models.

Documents are rows with `doc_id` and `text`; some operators also read `source` or `lang`. Any value
may be null, rows may be duplicated, and empty input produces an empty result. An operator that
adds columns overwrites input columns of the same names and passes all others through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that this package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

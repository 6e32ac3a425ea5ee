"""Text preprocessing for language model training: filtering, deduplication, mixing and packing.

Nothing else in the library depends on this package. Document operators require an integer `doc_id`
and a `text` column. They preserve all other columns, except that an output column overwrites an
input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

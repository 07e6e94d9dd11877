"""Text corpus preparation for language model training.

Each module at this level implements one DataFrame-to-DataFrame operator, and ``jobs`` applies them
to the corpus tables. Documents have an integer ``doc_id`` and a ``text``. Operators read only the
columns they specify, so other columns can have any name.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

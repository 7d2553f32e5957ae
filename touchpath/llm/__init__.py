"""Text corpus preparation for language model training: cleaning, deduplication, scoring, mixing and archiving.

All operators handle these edge cases the same way, and each documents its own special cases:

- Null text is treated as an empty string, and long text is never truncated.
- Rows with a null id are dropped because a result cannot reference them.
- Operators read only their documented columns. Other columns may have any name and pass through filters unchanged.
- An empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and Arrow but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that turn a table of documents into training data for a language model.

All operators take a DataFrame with ``doc_id`` and ``text`` and handle edge cases consistently:

* Null text is treated as empty, and long text is never truncated.
* A null ``doc_id`` is allowed. Nulls rank last when ids are used as a tiebreaker.
* Empty input produces an empty result with the usual schema.
* Extra columns never affect the result. Operators that return their input rows pass them
  through, except that an output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle the array helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

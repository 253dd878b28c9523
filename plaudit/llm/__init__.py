"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this subpackage. Unless an operator documents otherwise:

* It reads only the specified input columns. Output columns overwrite existing columns of the same
  name, and all other columns are left unchanged regardless of their names.
* Empty input produces an empty result with the usual schema.
* Intermediate results are written to ``spark.checkpoint.dir``, so losing an executor only reruns its active tasks.
"""

from pyspark import cloudpickle

import plaudit

# Pickle the library's functions by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(plaudit)

"""Text corpus preprocessing for LLM training: filtering, deduplication, privacy, data mixing and sequence packing.

Conventions shared by all operators in this package:

- Null text is treated as an empty string, and an empty input DataFrame produces an empty result.
- Input column names are passed as arguments. Other columns are ignored or passed through; any column with the same
  name as an output column is overwritten.
- Intermediate results are checkpointed to ``spark.checkpoint.dir``, so losing an executor reruns only its active tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text corpus preparation for language-model training: filtering, deduplication, mixing and sharding."""

from pyspark import cloudpickle

import touchline

# Serialize the package's code with each task, so executors do not need it installed.
cloudpickle.register_pickle_by_value(touchline)

"""modelyard: recommendation, classification and model evaluation on Spark DataFrames.

Every public function takes DataFrames (or a SparkSession and paths) and returns
DataFrames or fitted ``pyspark.ml`` models. Heavy work is expressed with the
DataFrame API so that Catalyst plans it and the cluster executes it; nothing
collects whole tables to the driver.

Subpackages:

* ``sources``   -- table, CSV, text and LIBSVM readers; sinks, snapshots, run history.
* ``functions`` -- column expressions (id parsing, key hashing, clamping, text).
* ``operators`` -- DataFrame operators: ratings prep, ranking and error metrics,
  curves, confusion metrics, gain and lift, profiling, promotion gate.
* ``plans``     -- whole jobs: factor-model recommenders, forests, logistic
  regression, tuning and per-dataset runs.
* ``streaming`` -- Structured Streaming jobs over located posts.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions of this package travel to the workers inside their tasks, so workers need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

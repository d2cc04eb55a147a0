"""Leaf-wise regression trees, trained on histograms that Spark aggregates over pre-binned rows.

MLlib grows trees level-wise, repeats preprocessing for every fit, and cannot warm-start from saved trees. Here the
rows stay on the executors in `blocks`. Each step of `growing` is one aggregation over the `training` rows, and only
the aggregated statistics and the fitted `ensemble` are returned to the calling process.
"""

import sys

from pyspark import cloudpickle

# Serialize the code with each task, so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

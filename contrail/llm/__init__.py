"""Operations that prepare text corpora for training language models.

Functions that run inside Spark tasks travel with the job, so the executors need
numpy and pyarrow but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

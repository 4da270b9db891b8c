"""Jobs that prepare text for training language models: language labels, near-duplicate
groups, benchmark leaks, licences, readable page text, scores and token ids.

Functions of this package that run inside tasks travel with the job, so executors need
the third-party libraries but no installed copy of this one.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Reporting, document search, table maintenance and stream processing on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few Python helpers that run inside tasks are shipped with the job and the
# package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

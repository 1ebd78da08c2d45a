"""Text operators for preparing language-model training data.

Nothing else in the library imports this package.  Its functions travel to the
executors by value, so worker machines need numpy, pyarrow and the tokenizer
libraries, but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

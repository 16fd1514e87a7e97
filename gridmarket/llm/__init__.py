"""Operations that turn raw web text into language-model training data."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with their code, so that it need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

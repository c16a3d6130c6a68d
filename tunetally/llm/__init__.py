"""Text corpus preprocessing for LLM training: filtering, scanning, deduplication, mixing and tokenization.

Each module provides one operator, a function that takes DataFrames and returns a DataFrame. :mod:`tunetally.llm.audits`
applies them to a folder of tables. An operator's output columns overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

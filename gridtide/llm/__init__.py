"""Operators that turn raw text into training data for language models.

Each module defines one operator, which takes and returns DataFrames; ``queries`` applies them to the tables in an
input directory. Unless its docstring says otherwise, an operator

- returns one row per input row, including duplicates, and no rows for an empty table;
- never truncates text, and treats null text as an empty string;
- replaces invalid UTF-8 bytes with U+FFFD, so that one corrupt document cannot fail a job;
- passes all other columns through, including nulls, but overwrites any with the same name as an output column;
- reports zero-based, end-exclusive offsets in code points.

The Python functions are pickled by value, so executors need the third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

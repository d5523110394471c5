"""Text corpus preprocessing for language-model training.

Every operator takes and returns DataFrames. A *document* is a row with an integer ``doc_id`` and a
``text``. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- every row gets its own result, including duplicate rows and rows without an id;
- extra columns pass through, but an output column overwrites an input column of the same name;
- empty input produces empty output.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with tasks and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text corpus preprocessing for language models: archives, deduplication, filtering, tokenization and packing.

Nothing else in the library imports this package. Its operators follow these conventions:

* IDs are integers, and each ID identifies one text. Rows with the same ID are treated as the same document.
* Null text is treated as empty, and texts are never truncated.
* Columns that an operator does not use are passed through or ignored, regardless of their names. An output
  column overwrites any input column with the same name.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Serialize helpers with the tasks that call them, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text corpus preparation for LLM training: filtering, deduplication, decontamination, tokenization and archiving.

Unless documented otherwise, operators read only the columns they specify, so other column names cannot conflict. Null
text is treated as an empty string, rows with a null id are dropped, and rows are deduplicated by id, keeping the
lexicographically greatest text. Empty input produces an empty result. Text is always processed in full.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text preparation for language model training: extraction, filtering, deduplication and mixing.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Those that add columns overwrite any
existing columns of the same name and preserve the rest. Nothing else in the library depends on this
package. Its code is pickled by value and shipped with tasks, so it need not be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text corpus preprocessing for LLM training: filtering, deduplication, scoring, tokenization and archiving.

Unless documented otherwise, an operator takes a DataFrame with ``doc_id`` and ``text`` and follows these rules:

- It returns one row per input row, so duplicates are preserved and empty input produces empty output.
- Null text is treated as an empty string. A ``doc_id`` may be null or non-unique; ID and content identify a row.
- Documents are processed in full, without truncation.
- Other columns pass through, except that an output column replaces an input column of the same name.
- Intermediate tables are written under ``spark.checkpoint.dir``, so losing an executor only reruns its own tasks.

Nothing else in the library imports this subpackage.
"""

import sys

from trailset.session import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])

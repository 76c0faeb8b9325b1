"""Text preprocessing for language model training: filtering, deduplication, scrubbing, formatting and mixing.

Unless documented otherwise, operators take documents with an integer `doc_id` and a `text` column, and handle edge
cases the same way:

- Null text is treated as empty, and long text is never truncated.
- Rows with the same ID and text count as one document, and each gets that document's result. IDs may be null.
- Extra columns pass through unchanged, unless an output column of the same name overwrites them.
- Empty input produces empty output.
"""

from tillbook.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

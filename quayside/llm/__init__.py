"""Text corpus preprocessing for language model training.

The operators take DataFrames and read only their documented columns, usually an integer `doc_id`
and `text`. Additional columns never cause conflicts, regardless of their names. The rest of
Quayside does not depend on this package.
"""

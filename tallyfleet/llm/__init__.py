"""Text corpus preprocessing for model training: filtering, deduplication, redaction, tokenisation and layout.

Operators take a DataFrame of documents with `doc_id` (an integer) and `text` columns. Null text is treated as empty.
Only these two columns are read, so other columns cannot collide with intermediate column names. Nothing else in the
library depends on this package.
"""

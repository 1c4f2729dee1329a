"""Text corpus preprocessing for language model training.

Operators take documents as a DataFrame with an integer `doc_id` and a `text` column. Other columns
are ignored or passed through unchanged, regardless of their names. Nothing else in the library
depends on this package.
"""

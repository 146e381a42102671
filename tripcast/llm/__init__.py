"""Text corpus preparation for language model training: scoring, deduplication, decontamination and tokenisation.

Operators take a DataFrame with an integer `doc_id` column and a `text` column. Unless documented otherwise, they
return one row per input row, preserve all input columns, and overwrite existing columns on a name collision.
"""

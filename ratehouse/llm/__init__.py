"""Text corpus preparation for language model training: cleaning, deduplication, mixing and packing.

Operators take a DataFrame of documents (`doc_id`, `text`) or embeddings (`vec_id`, `embedding`). Other columns are
ignored or passed through unchanged, regardless of their names. Nothing else in the library depends on this package.
"""

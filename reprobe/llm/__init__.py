"""Text preparation for language model training: filtering, deduplication, mixing and encoding.

Operators take a DataFrame with ``doc_id`` and ``text``. Those that add columns overwrite existing
columns of the same name and preserve all others. Nothing else in the library imports this package.
"""

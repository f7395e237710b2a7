"""Text preprocessing for language model training: filtering, deduplication, mixing and packing.

Documents are rows with an integer ``doc_id`` and a ``text``. Every operator processes the full text
and selects only the columns it needs, so extra input columns never collide with its own.
"""

"""Text preprocessing for language models: extraction, filtering, deduplication and tokenization.

Document operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Nothing else in the
library depends on this package.
"""

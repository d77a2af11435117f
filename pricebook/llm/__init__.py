"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a ``DataFrame -> DataFrame`` function with
its own parameters: repeated passages, personal data, language, near-duplicate
vectors and documents, exact copies, quality, overlap of filters, token counts,
SentencePiece encoding, benchmark leaks, sharding and whitening of embeddings.  ``jobs`` runs them over a folder of tables.
"""

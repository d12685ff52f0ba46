"""Operators for preparing language-model training data: documents, pages and embeddings in, tables or files out."""

"""Jobs that prepare text and embeddings for language-model training.

Nothing else in the package imports this subpackage.
"""

"""Preparing text corpora and embeddings for language-model training, as Spark jobs."""

"""Preparation of large text corpora for language-model training: filters,
de-duplication, pseudonyms, tokens and packing, each as a Spark job."""

"""Preparation of text corpora for language models: deduplication, quality and
privacy filters, mixing, tokenisation, language-model scoring and vector search."""

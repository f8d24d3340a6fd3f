"""Preparation of text corpora for language-model training: deduplication,
filtering, decontamination, pseudonyms, mixing, sharding and web archives."""

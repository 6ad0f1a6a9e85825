"""Preparing text corpora for language-model training: counting, filtering,
deduplicating, decontaminating, mixing and sharding documents at scale."""

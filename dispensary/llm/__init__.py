"""Preparing text corpora for language-model training: cleaning, counting, packing and formatting."""

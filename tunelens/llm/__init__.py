"""Preparing text corpora for language-model training: scans, de-duplication, packing, formats."""

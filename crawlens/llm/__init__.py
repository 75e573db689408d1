"""Preparing a text corpus for language-model training: filters, near-duplicate removal,
source mixing, packing, sharding, web-page text, licence scans and vector search."""

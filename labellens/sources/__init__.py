"""Readers and writers for tables, CSV corpora, incoming files, reports, results and models."""

"""Readers and writers for source tables, dated feeds, legacy file formats and the output store."""

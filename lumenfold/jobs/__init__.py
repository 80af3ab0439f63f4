"""Batch entry points. Each job reads directories or tables and writes its results to an output directory."""

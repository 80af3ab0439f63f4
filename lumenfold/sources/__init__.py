"""Readers and writers: image folders, label CSV, catalogs, checkpoints and versioned outputs."""

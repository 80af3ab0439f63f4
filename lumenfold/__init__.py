"""Catalog, profile and classify large photo collections with Spark.

``functions``  column expressions
``operators``  DataFrame-to-DataFrame transformations
``sources``    readers and writers
``kernels``    per-file and per-batch helpers that run inside tasks
``training``   data-parallel training of the photo classifier
``jobs``       batch entry points that take input and output directories
``streaming``  incremental versions of the catalog and scoring jobs
``plans``      predefined queries over a directory of Parquet tables
``llm``        optional text corpus preprocessing for language model training
"""

__version__ = "0.1.0"

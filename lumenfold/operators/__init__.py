"""DataFrame-to-DataFrame transformations. They chain with ``DataFrame.transform`` and write no outputs."""

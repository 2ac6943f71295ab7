"""DataFrame-to-DataFrame building blocks, applied with ``df.transform`` or directly."""

"""DataFrame-to-DataFrame building blocks of the screener."""

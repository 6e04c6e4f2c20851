"""DataFrame-in, DataFrame-out operators with no file I/O or path dependencies."""

"""DataFrame transformations. They take column names and are independent of file I/O."""

"""DataFrame transformations shared by batch and streaming jobs. None of them writes to a table."""

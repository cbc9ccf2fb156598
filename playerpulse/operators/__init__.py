"""DataFrame transformations shared by the batch loads, streaming jobs and reports."""

"""DataFrame transformations for the live feed, shared by batch and streaming jobs."""

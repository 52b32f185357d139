"""DataFrame transformations. Each one processes any number of tournaments at once."""

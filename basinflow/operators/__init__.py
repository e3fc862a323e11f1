"""DataFrame transformations, each processing all basins in a single query plan."""

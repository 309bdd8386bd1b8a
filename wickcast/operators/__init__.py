"""DataFrame transformations that scale to any number of series of any length."""

"""DataFrame transformations. They do not read input tables or write results."""

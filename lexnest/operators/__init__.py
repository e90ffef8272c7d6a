"""DataFrame operators: entity cleaning, nesting, top-k, graphs, text statistics and checks."""

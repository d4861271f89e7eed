"""Currency graph algorithms. Each quote is an edge from its base currency to the quoted currency."""

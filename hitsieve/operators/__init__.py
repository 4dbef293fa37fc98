"""Table operators: joins, neighbour search, graph algorithms, linear algebra and metrics."""

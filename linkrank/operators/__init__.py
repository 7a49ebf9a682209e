"""DataFrame operators: extraction, graph, ranking, ordering, statistics."""

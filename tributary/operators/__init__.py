"""DataFrame operators: relational helpers, aggregates, windows, the as-of join, restocking and the Arrow-batched Python surface."""

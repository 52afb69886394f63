"""Research reports on prices, fundamentals, valuations and indices, computed from the feeds."""

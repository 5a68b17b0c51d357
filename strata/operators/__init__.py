"""DataFrame operators: projections, windows, joins, data-quality checks and profiles."""

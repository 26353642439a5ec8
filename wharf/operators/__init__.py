"""DataFrame-to-DataFrame operators: conform, latest versions and merges, FX, costs, dimensions,
revenue reports and data-quality checks."""

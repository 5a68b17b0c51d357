"""Table models (bronze to silver, silver to gold), data-quality reports and layer pipelines."""

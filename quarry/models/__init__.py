"""Model helpers: evaluation as aggregates and caching for repeated fits."""

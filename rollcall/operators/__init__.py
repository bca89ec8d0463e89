"""DataFrame transformations: flattening, the daily rollup, enrichment and shared algorithms."""

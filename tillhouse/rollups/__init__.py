"""Pre-aggregated daily summaries that dashboards query instead of the order lines."""

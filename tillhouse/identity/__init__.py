"""Entity resolution for customer accounts and product listings."""

"""End-to-end orchestration of the warehouse layers."""

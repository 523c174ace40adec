"""Serving layer: read-optimized tables for analysts and external tools, with tax IDs removed."""

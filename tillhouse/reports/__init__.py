"""Analytical reports built on the star schema and the KPI tables."""

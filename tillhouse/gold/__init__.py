"""Gold layer: the date dimension and KPI tables. KPIs store only sums and counts, never rates."""

"""Bronze layer: raw, uncleaned copies of the source tables with lineage columns."""

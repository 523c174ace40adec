"""The star schema: facts and dimensions with a fixed grain, pre-joined for downstream use."""

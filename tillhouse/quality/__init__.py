"""Checks for constraints that file storage does not enforce, and reconciliation between layers."""

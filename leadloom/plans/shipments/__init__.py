"""Paid shipment analyses: versioning, attribution and revenue."""

"""Skew-resistant DataFrame operators that distribute hot keys across the cluster."""

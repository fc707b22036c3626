"""Routing of phone lists to matching campaigns."""

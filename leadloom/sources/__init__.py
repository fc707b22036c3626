"""Readers for the CRM, order and report tables. All reads use an explicit schema."""

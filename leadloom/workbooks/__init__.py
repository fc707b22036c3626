"""Bulk ingestion of uploaded XLSX and ODS workbooks."""

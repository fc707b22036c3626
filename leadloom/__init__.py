"""Sales-funnel analytics for CRM data, written as PySpark jobs."""

__version__ = "0.1.0"

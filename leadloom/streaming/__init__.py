"""Structured Streaming jobs that incrementally update tables as rows arrive.

CRM rows can arrive arbitrarily late, so no job sets a watermark or drops late data.
"""

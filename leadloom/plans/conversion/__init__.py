"""The conversion report: assignments, orders and conversion rates by week, campaign and segment.

A conversion rate here is the ratio of two independent counts. Assignments and orders
(conversions) are each counted by their own date and campaign, so a rate may exceed 100%.
"""

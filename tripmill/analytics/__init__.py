"""Demand, revenue, route and fleet analytics on the trip fact table.

Each function takes the facts as a DataFrame, persisted or lazily derived, and scans them once.
"""

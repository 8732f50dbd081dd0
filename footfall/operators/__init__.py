"""Reusable DataFrame transformations.

They assume skewed data: one member, shop, mall or duplicated sale may account for a large share of all rows. Rows
are therefore aggregated before joins and sorts, and window partitions are always bounded by the calendar, a
dimension table or an explicit block size.
"""

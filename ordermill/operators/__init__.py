"""Generic DataFrame operators with no order-specific logic.

Each operator is exact and stays parallel under data skew, where a single key
or value accounts for a large share of the rows.
"""

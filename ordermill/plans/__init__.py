"""Marketplace jobs, composed from the operators.

Each subpackage has a ``queries`` module whose functions take a SparkSession and a
data directory and return a result, and a ``sql`` directory with the equivalent queries
in plain SQL.
"""

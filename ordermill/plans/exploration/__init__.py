"""Exploratory data analysis of an export: data quality, order composition, late deliveries and review scores."""

"""Reporting queries for the sales dashboards."""

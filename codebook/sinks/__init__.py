"""Sinks: CSV and JSON per table, bundles, load-key replacement and JDBC."""

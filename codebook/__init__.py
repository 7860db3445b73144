"""codebook: turn periodic reference-data deliveries into typed, audited tables with Spark.

A delivery is a ZIP package of XML and dBase (DBF) code tables.  The library
expands archives on executors, flattens XML by its XSD schema, decodes DBF
records, writes manifests and reject lists as data, and reloads any period
idempotently.  Every step is a DataFrame operator, so one job handles many
packages at once.
"""

__all__ = ["sources", "functions", "operators", "sinks", "plans", "streaming", "jobs"]

"""Sources: file listings, archives, and the XML, DBF and CSV formats inside them.

The format codecs run in Arrow-batched Python tasks (``mapInArrow``); all
relational work on their output stays in Catalyst.
"""

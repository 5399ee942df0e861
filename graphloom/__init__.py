"""graphloom: graph-enriched analytics on Spark DataFrames.

Ordinary tables are treated as property graphs (one DataFrame per node label
and per edge type); graph algorithms run as iterated joins and aggregates, and
their results come back as ordinary columns. On top of that sit the fraud-ring
features, the supply-chain medallion tables with bill-of-materials and impact
analysis, graph-expanded retrieval, and data-quality gates.
"""

__all__ = ["session"]

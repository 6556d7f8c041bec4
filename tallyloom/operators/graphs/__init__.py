"""Iterative graph algorithms over an edge table with non-null ``src`` and ``dst`` columns.

Intermediate results are checkpointed to the shared folder at least every few iterations, which
truncates lineage and keeps recovery from executor loss cheap.
"""

from tallyloom.operators.graphs.components import connected_components
from tallyloom.operators.graphs.paths import shortest_hops
from tallyloom.operators.graphs.rank import page_rank

__all__ = ["connected_components", "page_rank", "shortest_hops"]

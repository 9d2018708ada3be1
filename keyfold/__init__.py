"""keyfold: keyed, versioned tables and identity reports as Spark jobs.

The package turns partitioned event logs into keyed tables (one row per key,
latest version wins), keeps merge-on-read change histories with point-in-time
reads, and builds the identity, behavior, trip and load/export jobs on top.
Everything is expressed with DataFrame and Spark SQL operations so that
Catalyst plans the shuffles, pushdown and pruning.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]

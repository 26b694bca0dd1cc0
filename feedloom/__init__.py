"""feedloom: turn landing feeds of JSON change messages into evolving entity tables with Spark.

Every message of a load run gets exactly one disposition (malformed envelope, unnamed, malformed payload,
duplicate within the run, duplicate of a stored row, or loaded). Loaded messages are flattened into one
all-text table per entity whose columns only grow; diverted messages go to side tables with a reason;
a run is committed to the ledger only after its counts reconcile.
"""

__all__ = ["config"]

"""Incremental and streaming upkeep of the typed tables and their views.

Upload files land in a folder as they arrive.  A Structured Streaming file
source picks them up; ``foreachBatch`` stores each micro-batch exactly once
(an anti-join on the table key, limited to the partitions the batch
touches) and recomputes only the groups of a derived view that the batch
changed.  Views are written per micro-batch into their own ``_batch=<id>``
folder, so a micro-batch replayed after a restart overwrites its own
output instead of adding to it; readers take each group's latest batch.
"""

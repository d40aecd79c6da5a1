"""Structured Streaming versions of the incremental warehouse views.

``views`` runs each view over arriving files and writes exactly-once batch
logs; ``sinks`` reads those logs back (all rows, or the latest rows per key)
and compacts them into snapshots so that reads stay cheap as batches pile up.
"""

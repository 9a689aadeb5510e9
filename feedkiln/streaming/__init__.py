"""Structured Streaming jobs: continuous versions of the report, run and file loaders.

Each job reads its source as a file stream, keeps its progress in a checkpoint under the
shared folder, and writes through ``foreachBatch`` with writes keyed by the micro-batch
id, so a batch replayed after a failure overwrites its own output instead of adding to
it.
"""

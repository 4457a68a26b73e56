"""Incremental jobs: streamed usage and weather, and batch merges into a stored table.

Every micro-batch writes only to folders named by its batch id, with
overwrite, so a batch that is replayed after a failure or a restart rewrites
the same files instead of adding to them.
"""

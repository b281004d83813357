"""Structured Streaming jobs that incrementally update tables as files arrive.

Each ``*_writers`` function takes a workspace and a streaming DataFrame and returns writers that are
ready to start, with their checkpoints in the output directory. Each ``stream_*`` job replays a stored
input table through those writers in several chunks and returns the resulting table.
"""

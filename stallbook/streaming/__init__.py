"""Streaming jobs that update warehouse tables as files land, including late and out-of-order files.

Watermarks are not used because they would drop late corrections. Every micro-batch is an
idempotent merge, so replaying one after a restart is safe.
"""

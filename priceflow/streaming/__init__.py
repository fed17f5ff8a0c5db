"""Streaming jobs that incrementally update stored tables.

Changes and revisions can arrive arbitrarily late, so no watermarks are used and state lives in the stored
tables. Spark commits a micro-batch only after it is written, and writes are idempotent, so replays are safe.
"""

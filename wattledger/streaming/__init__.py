"""Structured Streaming jobs. None uses a watermark, as backfills of any age must be processed."""

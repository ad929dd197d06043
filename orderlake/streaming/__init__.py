"""Structured Streaming jobs. None uses a watermark, as corrections can arrive arbitrarily late."""

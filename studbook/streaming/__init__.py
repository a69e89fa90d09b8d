"""Structured Streaming jobs that update tables incrementally as files arrive.

No job uses a watermark, so late rows and duplicates are handled correctly regardless of delay.
"""

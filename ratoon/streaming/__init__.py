"""Structured Streaming jobs. Each stores its checkpoint and outputs in one directory and resumes from there.

No job uses a watermark: field records can arrive months late and must not be dropped.
"""

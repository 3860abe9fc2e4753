"""Structured Streaming jobs that update tables incrementally as payments arrive.

Payments can be duplicated or arrive days late, and none may be lost, so no job uses a watermark. Each job checkpoints
to its output directory and resumes when restarted with the same directory.
"""

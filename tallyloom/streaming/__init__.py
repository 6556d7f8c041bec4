"""Structured Streaming jobs that incrementally update a stored table as files arrive.

No job uses a watermark, so late data is never dropped. Each returns its running query. When
restarted with the same table path, a job resumes from its checkpoint with exactly-once results.
"""

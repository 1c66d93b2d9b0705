"""Tables maintained incrementally with Structured Streaming.

Rows can arrive months late and none may be dropped, so no job sets a watermark. Instead, each job
updates its stored table and converges to the same result regardless of input order, batch
boundaries or restarts.
"""

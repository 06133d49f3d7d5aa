"""Tables maintained incrementally with Structured Streaming.

Records can arrive weeks late and must not be dropped, so no job sets a watermark. Results are independent of
micro-batch boundaries, and a stopped job resumes from its checkpoint.
"""

"""Incremental jobs built on Structured Streaming.

Each job takes a streaming DataFrame and an output directory, writes its result to ``output/table`` and its checkpoint
to ``output/progress``, and resumes from that checkpoint on restart. None uses a watermark, because files and log rows
can arrive weeks late and must still be included.
"""

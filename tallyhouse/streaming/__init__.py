"""Tables in the ``live`` namespace, maintained by Structured Streaming.

No stream uses a watermark, because late rows must never be dropped. Spark's state store holds state
that grows with the number of keys; state that would grow with the number of events is kept in the
stored table instead. Results are independent of arrival order, batch sizes and restarts.
"""

"""Tables maintained incrementally with Structured Streaming.

Candles may be revised or arrive weeks late and must not be dropped, so no watermark is used.
History is stored in keyed tables, and each micro-batch applies an idempotent, versioned update
to the affected partitions. Results do not depend on arrival order, batch boundaries or restarts.
"""

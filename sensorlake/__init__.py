"""sensorlake: Spark jobs for sensor telemetry.

Devices publish JSON readings to a topic. The library decodes and validates
them, computes per-series statistics over event-time windows, flags
out-of-range values, and maintains the stored tables (raw readings, minute
aggregates, anomalies) with deduplication, retention and clustering. The same
DataFrame transforms serve batch replays and Structured Streaming jobs.
"""

__version__ = "0.1.0"

"""Data sources and sinks: extracts, the batch feed and the warehouse."""

"""Data sources and sinks: input tables, stored tables, topics and the shared scratch folder."""

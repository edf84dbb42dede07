"""Data sources and sinks: the message topic, files, stored tables and the shop's website."""

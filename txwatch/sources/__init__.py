"""Readers of stored tables and live outputs, the topic source and the publisher."""

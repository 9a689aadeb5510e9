"""Readers and writers: landing listings, warehouse tables and run partitions."""

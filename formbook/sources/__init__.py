"""Feed and schedule readers, and I/O for tables and small JSON documents in shared storage."""

"""Data I/O: declared schemas, the response log, snapshots, exports and stored tables."""

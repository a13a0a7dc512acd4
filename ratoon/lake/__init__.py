"""Data lake utilities for writing, retaining and querying dated snapshots of JSON rows."""

"""Landing plans: manifests that define what to ingest, and the jobs that execute them for a date label."""

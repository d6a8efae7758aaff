SELECT file_name, size_bytes FROM (${ingest/landing_file_inventory})

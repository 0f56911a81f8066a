"""Writers: partitioned tables for reruns and upserts, databases and catalog definitions."""

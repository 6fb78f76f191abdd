"""Sales ingestion into the raw layer: CSV extracts and incremental copies."""

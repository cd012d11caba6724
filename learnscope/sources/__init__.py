"""Reading and writing tables: source scans, CSV ingest, catalog publishing, JDBC."""

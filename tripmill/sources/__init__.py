"""Storage layer: source files, ingestion and warehouse tables."""

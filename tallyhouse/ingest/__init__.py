"""Raw extract ingestion: inventory, loading with lineage, load validation and staging."""

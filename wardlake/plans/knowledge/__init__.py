"""Jobs that apply the medical knowledge graph."""

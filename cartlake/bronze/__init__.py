"""Bronze layer: raw source records with lineage metadata."""

"""Writers: monthly report upserts, text exports, staged and quarantined lines."""

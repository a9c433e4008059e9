"""Models fitted to measurements, scores and curated pairs."""

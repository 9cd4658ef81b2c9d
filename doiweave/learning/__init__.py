"""Machine learning models trained on titles and citations."""

"""Models trained on the catalog: listing and word similarity, topics, tags and relevance."""

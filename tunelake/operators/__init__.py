"""DataFrame operators: cleaning, statistics, tags, enrichment, artists,
features, clustering, similarity and classification."""

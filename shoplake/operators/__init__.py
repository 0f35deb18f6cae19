"""DataFrame -> DataFrame building blocks: ordered sequences, latest-per-key, keyed upsert, top-n, nested JSON."""

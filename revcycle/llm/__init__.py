"""Training-data operators over document tables: cleaning, deduplication,
mixing, sharding and tokenizing text at cluster scale."""

"""Training-data operators: cleaning, deduplicating, tokenising and packing large text corpora."""

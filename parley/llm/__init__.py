"""Training-data preparation: cleaning, filtering, deduplicating, searching
and packing large text corpora."""

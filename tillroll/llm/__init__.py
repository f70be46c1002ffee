"""Training-data operators: deduplication, decontamination, scoring, archives and packing."""

"""Training-data operators: language, quality, near copies, benchmark leaks, mixing, sharding, archives."""

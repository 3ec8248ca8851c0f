"""Column-level functions: record contracts, JSON codecs, text and scalar helpers."""

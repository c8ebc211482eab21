"""Query plan utilities: size estimation, skew handling and shared scratch storage."""

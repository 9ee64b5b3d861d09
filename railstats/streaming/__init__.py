"""Incremental maintenance of stored stops, legs and daily figures from a delivery stream."""

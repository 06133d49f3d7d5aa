"""Approximate queries that trade a stated error for lower cost: sketches, sampling and similarity search."""

"""Individual export steps, run in isolation to show their effect on the data."""

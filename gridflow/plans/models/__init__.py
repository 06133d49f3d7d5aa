"""Visitor flow models, each fitted on aggregates that Spark computes over the full dataset."""

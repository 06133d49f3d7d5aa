"""Visitor flow over time, per cell, per town and across the whole grid."""

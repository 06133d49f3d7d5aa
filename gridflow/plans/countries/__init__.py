"""Visitor origin reports, based on the home country lists in the readings."""

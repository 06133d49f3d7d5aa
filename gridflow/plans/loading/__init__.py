"""Load the monthly files into tables: raw, validated, and deduplicated to the latest reading per cell and timestamp."""

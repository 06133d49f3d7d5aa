"""Jobs for delivered CSV files: header audits, loading by column name, redelivery handling and JSON conversion."""

"""Join, comparison, lookup, projection, sort and filter jobs for delimited feeds with shared keys."""

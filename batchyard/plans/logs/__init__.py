"""Node log processing: event parsing, masking for sharing, archiving, search and routing."""

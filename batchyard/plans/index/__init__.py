"""Apply a document change log to a document table and a sharded inverted index."""

"""Jobs that count words and regex matches in text files."""

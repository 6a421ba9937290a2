"""Jobs that exchange records with other tools through text, sequence and markup files."""

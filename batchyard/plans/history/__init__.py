"""Parse batch cluster job histories and analyze runtimes, skew and failures."""

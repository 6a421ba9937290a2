"""Jobs that run user-defined Python code or external programs. They also serve as examples."""

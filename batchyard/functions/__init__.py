"""Column expressions. All but ``bulk_bytes_hash`` are evaluated in the JVM."""

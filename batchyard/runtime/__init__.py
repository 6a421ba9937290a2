"""Runtime utilities used by all other layers: sessions, shared storage and small data transfers."""

"""Entry point for ``python -m batchyard`` and ``spark-submit``."""

from batchyard.cli import main

if __name__ == "__main__":
    main()

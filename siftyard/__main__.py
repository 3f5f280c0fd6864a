"""CLI entry point for ``python -m siftyard`` and ``spark-submit``."""

from siftyard.cli import main

if __name__ == "__main__":
    main()

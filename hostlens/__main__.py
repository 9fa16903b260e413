"""CLI entry point for ``python -m hostlens`` and ``spark-submit``."""

from hostlens.cli import main

if __name__ == "__main__":
    main()

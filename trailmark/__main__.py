"""CLI entry point for ``python -m trailmark`` and ``spark-submit``."""

from trailmark.cli import main

if __name__ == "__main__":
    main()

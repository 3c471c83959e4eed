"""CLI entry point for ``python -m foldwood`` and ``spark-submit``."""

from foldwood.cli import main

if __name__ == "__main__":
    main()

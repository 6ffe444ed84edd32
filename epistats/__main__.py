"""CLI entry point for ``python -m epistats`` and ``spark-submit``."""

from epistats.cli import main

if __name__ == "__main__":
    main()

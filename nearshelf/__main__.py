"""CLI entry point for ``python -m nearshelf`` and ``spark-submit``."""

from nearshelf.cli import main

if __name__ == "__main__":
    main()

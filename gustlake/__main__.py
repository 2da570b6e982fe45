"""CLI entry point for ``python -m gustlake`` and ``spark-submit``."""

from gustlake.cli import main

if __name__ == "__main__":
    main()

"""CLI entry point for ``python -m epitally``."""

from epitally.cli import main

if __name__ == "__main__":
    main()

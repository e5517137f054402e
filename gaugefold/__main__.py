"""CLI entry point for ``python -m gaugefold``."""

from gaugefold.cli import main

if __name__ == "__main__":
    main()

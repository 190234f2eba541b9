"""CLI entry point for ``python -m shoptrail``."""

from shoptrail.cli import main

if __name__ == "__main__":
    main()

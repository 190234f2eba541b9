"""Entry point for spark-submit. Takes the same arguments as ``python -m shoptrail``."""

from shoptrail.cli import main

if __name__ == "__main__":
    main()

"""CLI entry point for ``python -m bankspark``."""

from bankspark.cli import main

if __name__ == "__main__":
    main()

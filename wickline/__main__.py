"""Command-line entry point: ``python -m wickline --help``."""

from wickline.cli import main

if __name__ == "__main__":
    main()

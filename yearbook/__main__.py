"""Command-line entry point."""

from yearbook.cli import main

if __name__ == "__main__":
    main()

"""Entry point for `python -m clutchwork`."""

from clutchwork.cli import main

if __name__ == "__main__":
    main()

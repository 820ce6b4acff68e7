"""CLI entry point. Run with ``python -m exosift``, or pass this file to spark-submit."""

from exosift.cli import main

if __name__ == "__main__":
    main()

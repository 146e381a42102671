"""CLI entry point for `python -m tripcast` and spark-submit."""

from tripcast.cli import main

if __name__ == "__main__":
    main()

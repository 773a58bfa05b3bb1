"""CLI entry point for `python -m weirflow` and spark-submit."""

from weirflow.cli import main

if __name__ == "__main__":
    main()

"""CLI entry point for `python -m faunaflow` and spark-submit."""

from faunaflow.cli import main

if __name__ == "__main__":
    main()

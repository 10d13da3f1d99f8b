"""Entry point for `python -m ledgerwatch` and for `spark-submit`."""

from ledgerwatch.cli import main

if __name__ == "__main__":
    main()

"""Command-line entry point: python -m tallyfleet JOB DATA_DIR."""

from tallyfleet.cli import main

if __name__ == "__main__":
    main()

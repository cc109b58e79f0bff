"""CLI entry point for `python -m labourlake` and `spark-submit labourlake/__main__.py`."""

from labourlake.cli import main

if __name__ == "__main__":
    main()

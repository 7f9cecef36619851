"""CLI entry point for ``python -m rowcast`` and ``spark-submit rowcast/__main__.py``."""

from rowcast.cli import main

if __name__ == "__main__":
    main()

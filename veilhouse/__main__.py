"""Entry point for ``python -m veilhouse`` and ``spark-submit``."""

from veilhouse.cli import main

if __name__ == "__main__":
    main()

"""Entry point for ``python -m veilhouse.llm`` and ``spark-submit``."""

from veilhouse.llm.cli import main

if __name__ == "__main__":
    main()

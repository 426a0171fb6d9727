"""CLI entry point for ``python -m roundcast.llm`` and ``spark-submit``."""

from roundcast.llm.cli import main

if __name__ == "__main__":
    main()

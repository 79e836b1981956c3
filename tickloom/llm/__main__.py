"""Entry point for ``python -m tickloom.llm`` and ``spark-submit``."""

from tickloom.llm.jobs import main

main()

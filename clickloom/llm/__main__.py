"""CLI entry point: run ``python -m clickloom.llm COMMAND`` or pass this file to ``spark-submit``."""

from clickloom.cli import main
from clickloom.llm.commands import COMMANDS

if __name__ == "__main__":
    main(jobs=COMMANDS, program="clickloom.llm")

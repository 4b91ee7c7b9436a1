"""CLI entry point for the corpus queries: ``python -m tillroll.llm QUERY DATA_DIR``."""

from tillroll.cli import main
from tillroll.registry import all_queries

if __name__ == "__main__":
    main(queries=all_queries(["tillroll.llm.queries"]))

"""CLI entry point for `python -m wardline.llm` and spark-submit."""

from wardline.llm.cli import main

if __name__ == "__main__":
    main()

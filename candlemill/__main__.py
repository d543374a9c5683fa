"""Entry point for running a job with `python -m candlemill` or spark-submit."""

from candlemill.cli import main

if __name__ == "__main__":
    main()

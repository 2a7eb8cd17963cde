"""Entry point for `python -m forecourt` and for spark-submit."""

from forecourt.cli import main

if __name__ == "__main__":
    main()

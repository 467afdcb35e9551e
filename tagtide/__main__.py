"""Entry point for `python -m tagtide` and spark-submit."""

from tagtide.cli import main

if __name__ == "__main__":
    main()

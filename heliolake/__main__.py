"""CLI entry point. Run ``python -m heliolake`` or pass this file to ``spark-submit``."""

from heliolake.cli import main

if __name__ == "__main__":
    main()

"""Entry point for ``python -m wearwatch`` and ``spark-submit``."""

from wearwatch.cli import main

if __name__ == "__main__":
    main()

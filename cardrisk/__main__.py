"""Entry point for ``python -m cardrisk`` and ``spark-submit``."""

from cardrisk.cli import main

if __name__ == "__main__":
    main()

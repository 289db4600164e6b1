"""Entry point for ``python -m stockcast`` and for ``spark-submit``."""

from stockcast.cli import main

if __name__ == "__main__":
    main()

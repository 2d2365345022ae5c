"""Entry point for ``python -m staffgauge`` and ``spark-submit``."""

from staffgauge.cli import main

if __name__ == "__main__":
    main()

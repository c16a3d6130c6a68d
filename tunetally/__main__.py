"""Entry point for ``python -m tunetally`` and ``spark-submit``."""

from tunetally.cli import main

if __name__ == "__main__":
    main()

"""Entry point for ``python -m platmark`` and ``spark-submit``."""

from platmark.cli import main

if __name__ == "__main__":
    main()

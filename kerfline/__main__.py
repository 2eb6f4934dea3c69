"""CLI entry point for ``python -m kerfline`` and ``spark-submit``."""

from kerfline.cli import main

if __name__ == "__main__":
    main()

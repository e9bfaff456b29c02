"""Entry point for ``python -m haunts`` and ``spark-submit``."""

from haunts.cli import main

if __name__ == "__main__":
    main()

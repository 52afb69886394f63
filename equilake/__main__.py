"""Entry point for ``python -m equilake`` and ``spark-submit``."""

from equilake.cli import main

if __name__ == "__main__":
    main()

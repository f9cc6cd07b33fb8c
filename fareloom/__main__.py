"""Entry point for ``python -m fareloom`` and ``spark-submit``."""

from fareloom.cli import main

if __name__ == "__main__":
    main()

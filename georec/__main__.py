"""Entry point for ``python -m georec`` and ``spark-submit``."""

from georec.cli import main

if __name__ == "__main__":
    main()

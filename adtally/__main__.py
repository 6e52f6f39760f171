"""CLI entry point: ``python -m adtally`` or ``spark-submit adtally/__main__.py``."""

from adtally.cli import main

if __name__ == "__main__":
    main()

"""Entry point for ``python -m wattledger`` and ``spark-submit``."""

from wattledger.cli import main

if __name__ == "__main__":
    main()

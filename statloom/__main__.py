"""Entry point for ``python -m statloom`` and ``spark-submit``."""

from statloom.cli import main

if __name__ == "__main__":
    main()

"""Entry point for ``python -m riskframe`` and for ``spark-submit``."""

from riskframe.cli import main

if __name__ == "__main__":
    main()

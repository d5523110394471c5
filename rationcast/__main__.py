"""Entry point for ``python -m rationcast`` and ``spark-submit``."""

from rationcast.cli import main

if __name__ == "__main__":
    main()

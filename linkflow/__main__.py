"""Entry point for ``python -m linkflow`` and ``spark-submit``."""

from linkflow.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
